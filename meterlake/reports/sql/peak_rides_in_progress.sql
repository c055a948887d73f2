WITH changes AS (
    SELECT pickup_ts AS instant, 1 AS change FROM ($clean_rides)
    UNION ALL
    SELECT dropoff_ts, -1 FROM ($clean_rides)
    UNION ALL
    SELECT range, 0 FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)
),
levels AS (
    SELECT instant, instant::DATE AS ride_date, sum(sum(change)) OVER (ORDER BY instant)::BIGINT AS under_way
    FROM changes
    GROUP BY instant
)
SELECT
    ride_date,
    max(under_way) AS peak_rides,
    if(peak_rides > 0, first(instant ORDER BY under_way DESC, instant), NULL) AS peak_at,
    first(under_way ORDER BY instant) AS in_progress_at_start
FROM levels
WHERE year(ride_date) = 2025
GROUP BY ride_date
