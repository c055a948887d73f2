WITH measured AS (
    SELECT $distance_range AS distance_range, fare_amount, trip_minutes, fare_amount / trip_distance AS fare_per_mile
    FROM ($clean_rides)
)
SELECT
    distance_range,
    measure,
    count(*) AS total_rides,
    quantile_cont(amount, 0.25) AS p25,
    quantile_cont(amount, 0.5) AS p50,
    quantile_cont(amount, 0.75) AS p75,
    quantile_cont(amount, 0.95) AS p95,
    quantile_cont(amount, 0.99) AS p99
FROM measured UNPIVOT (amount FOR measure IN (fare_amount, trip_minutes, fare_per_mile))
GROUP BY ALL
