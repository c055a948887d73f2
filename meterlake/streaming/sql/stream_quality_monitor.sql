WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, pickup_ts) - to_hours(unnest(if(pickup_ts IS NULL, [0], [0, 6, 12, 18]))) AS window_start
    FROM rides
)
SELECT
    window_start,
    vendor_id,
    count(*) AS row_count,
    $violation_counts,
    row_count >= 20
        AND 5 * count(*) FILTER (trip_distance <= 0 OR fare_amount < 0 OR dropoff_ts < pickup_ts) > row_count AS alert
FROM windowed
GROUP BY window_start, vendor_id
