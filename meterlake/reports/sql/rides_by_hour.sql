SELECT hour(pickup_ts)::INT AS pickup_hour, count(*) AS total_rides FROM ($clean_rides) GROUP BY ALL ORDER BY ALL
