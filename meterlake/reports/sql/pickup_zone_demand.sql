SELECT pu_location_id, count(*) AS total_pickups
FROM ($clean_rides)
GROUP BY ALL
ORDER BY total_pickups DESC, pu_location_id NULLS FIRST
