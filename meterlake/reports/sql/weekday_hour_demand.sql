WITH calendar AS (
    SELECT isodow(day)::INT AS weekday, hour(day)::INT AS pickup_hour, count(*) AS days
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR) hours(day)
    GROUP BY ALL
),
observed AS (
    SELECT
        isodow(pickup_ts)::INT AS weekday,
        hour(pickup_ts)::INT AS pickup_hour,
        count(*) AS n,
        median(trip_distance / (nullif($trip_seconds, 0) / 3600)) AS median_mph
    FROM ($clean_rides)
    WHERE pickup_year = 2025
    GROUP BY ALL
)
SELECT weekday, pickup_hour, coalesce(n, 0) AS total_rides, total_rides / days AS rides_per_day, median_mph
FROM calendar
LEFT JOIN observed USING (weekday, pickup_hour)
