SELECT date_trunc('hour', pickup_ts) AS hour_start, pu_location_id, count(*) AS total_pickups
FROM ($clean_rides)
GROUP BY ALL
