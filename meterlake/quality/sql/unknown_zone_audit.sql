WITH ends AS (
    SELECT 'pickup' AS side, pu_location_id AS location_id, file_month FROM rides
    UNION ALL
    SELECT 'dropoff', do_location_id, file_month FROM rides
    UNION ALL
    SELECT unnest(['pickup', 'dropoff']), location_id, NULL FROM zones
)
SELECT
    side,
    location_id,
    CASE
        WHEN location_id IS NULL THEN 'null_id'
        WHEN location_id NOT IN (SELECT location_id FROM zones) THEN 'not_in_lookup'
        WHEN count(file_month) = 0 THEN 'unused'
        WHEN location_id IN (SELECT location_id FROM zones WHERE borough IS NULL) THEN 'no_borough'
    END AS finding,
    count(file_month) AS row_count,
    min(file_month) AS first_file,
    max(file_month) AS last_file
FROM ends
GROUP BY side, location_id
HAVING finding IS NOT NULL
