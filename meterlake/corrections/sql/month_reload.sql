WITH issues AS (
    SELECT *, false AS reloaded FROM rides
    UNION ALL
    SELECT *, true FROM rides WHERE file_month NOT IN (SELECT file_month FROM reissued_rides)
    UNION ALL
    SELECT *, true FROM reissued_rides
),
layers AS (
    SELECT *, $derived_columns
    FROM issues
    WHERE $passes_rules
    QUALIFY row_number() OVER (PARTITION BY reloaded, $ride_key ORDER BY file_month, row_id) = 1
)
SELECT
    pickup_year,
    pickup_month,
    count(*) FILTER (NOT reloaded) AS rides_before,
    count(*) FILTER (reloaded) AS rides_after,
    sum(total_amount) FILTER (NOT reloaded) AS revenue_before,
    sum(total_amount) FILTER (reloaded) AS revenue_after
FROM layers
GROUP BY ALL
