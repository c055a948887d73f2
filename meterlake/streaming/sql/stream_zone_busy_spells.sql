WITH pauses AS (
    SELECT
        pu_location_id,
        pickup_ts,
        pickup_ts > lag(pickup_ts) OVER (PARTITION BY pu_location_id ORDER BY pickup_ts) + INTERVAL 30 MINUTE AS paused
    FROM ($clean_rides)
    WHERE pu_location_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY pu_location_id ORDER BY pickup_ts) AS spell_no FROM pauses
)
SELECT pu_location_id, min(pickup_ts) AS spell_start, max(pickup_ts) AS spell_end, count(*) AS total_pickups
FROM numbered
GROUP BY pu_location_id, spell_no
HAVING total_pickups >= 3
