WITH repeated AS (
    SELECT
        $ride_key,
        count(*) AS copies,
        min(row_id) AS first_row_id,
        count(DISTINCT file_month) AS files,
        count(DISTINCT struct_pack($ride_details)) AS versions,
        count(DISTINCT [COLUMNS(* EXCLUDE (row_id, file_month, $ride_key))]) AS "\0"
    FROM rides
    GROUP BY $ride_key
    HAVING copies > 1
)
SELECT
    $ride_key,
    copies,
    first_row_id,
    files,
    versions,
    coalesce(string_agg(name, ',' ORDER BY cid) FILTER (distinct_values > 1), '') AS differing_columns
FROM repeated UNPIVOT (distinct_values FOR name IN ($ride_details))
JOIN pragma_table_info('rides') USING (name)
GROUP BY ALL
