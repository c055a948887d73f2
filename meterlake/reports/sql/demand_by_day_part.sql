SELECT day_part, count(*) AS total_rides, round(avg(fare_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_amount, round(avg(trip_distance), 2) AS avg_distance
FROM ($clean_rides)
GROUP BY ALL
ORDER BY total_rides DESC, day_part
