WITH issues AS (
    SELECT *, false AS is_new FROM rides WHERE file_month IN (SELECT file_month FROM reissued_rides)
    UNION ALL
    SELECT *, true FROM reissued_rides
),
standing AS (
    SELECT * FROM issues QUALIFY row_number() OVER (PARTITION BY is_new, file_month, $ride_key ORDER BY row_id) = 1
),
compared AS (
    SELECT
        file_month,
        $ride_key,
        CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END AS diff_type,
        max(standing.total_amount) FILTER (NOT is_new) AS old_total,
        max(standing.total_amount) FILTER (is_new) AS new_total,
        count(DISTINCT [COLUMNS(* EXCLUDE (row_id, file_month, is_new, $ride_key))]) AS "\0"
    FROM standing
    GROUP BY file_month, $ride_key
)
SELECT
    file_month,
    $ride_key,
    diff_type,
    string_agg(name, ',' ORDER BY cid) FILTER (distinct_values > 1) AS changed_columns,
    old_total,
    new_total
FROM compared UNPIVOT (distinct_values FOR name IN ($ride_details))
JOIN pragma_table_info('rides') USING (name)
GROUP BY ALL
HAVING diff_type <> 'changed' OR changed_columns IS NOT NULL
