WITH named AS (
    SELECT coalesce(borough, 'Unknown') AS borough, pu_location_id, zone_name, total_amount
    FROM ($clean_rides)
    LEFT JOIN zones ON pu_location_id = location_id
)
SELECT 'zone' AS level, borough, pu_location_id, zone_name, count(*) AS total_rides, sum(total_amount) AS revenue
FROM named
GROUP BY ALL
UNION ALL
SELECT 'borough', borough, NULL, NULL, count(*), sum(total_amount) FROM named GROUP BY borough
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), sum(total_amount) FROM named HAVING count(*) > 0
