SELECT pu_location_id, pickup_ts::DATE AS pickup_date, count(*) AS total_pickups
FROM ($clean_rides)
WHERE pu_location_id IS NOT NULL
GROUP BY ALL
