WITH offered AS (
    SELECT *, $derived_columns, row_number() OVER (PARTITION BY $ride_key ORDER BY file_month, row_id) = 1 AS added
    FROM ($clean_documented)
)
SELECT
    file_month,
    pickup_year,
    pickup_month,
    count(*) FILTER (added) AS added_rides,
    count(*) FILTER (NOT added) AS skipped_rows,
    sum(total_amount) FILTER (added) AS added_revenue
FROM offered
GROUP BY ALL
