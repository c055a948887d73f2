SELECT
    $distance_range AS distance_range,
    count(*) AS total_rides,
    round(avg(trip_minutes)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration,
    round(avg(fare_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_amount,
    round(avg(fare_amount / trip_distance)::DECIMAL(38, 9), 2)::DOUBLE AS avg_amount_by_mile
FROM ($clean_rides)
GROUP BY ALL
ORDER BY total_rides DESC, distance_range
