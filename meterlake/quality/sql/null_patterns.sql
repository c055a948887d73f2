WITH flags AS (
    SELECT row_id, COLUMNS(* EXCLUDE (row_id, file_month)) IS NULL AS "\0" FROM rides
),
patterns AS (
    SELECT row_id, coalesce(string_agg(name, ',' ORDER BY cid) FILTER (is_null), '') AS null_columns
    FROM flags UNPIVOT (is_null FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    JOIN pragma_table_info('rides') USING (name)
    GROUP BY row_id
)
SELECT
    vendor_id,
    null_columns,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS vendor_share,
    count(*) FILTER (passenger_count = 0) AS zero_passenger_rows
FROM rides
JOIN patterns USING (row_id)
GROUP BY vendor_id, null_columns
