WITH states AS (
    SELECT pickup_ts, total_amount, 'before' AS origin FROM ($clean_rides)
    UNION ALL
    SELECT pickup_ts, total_amount, origin FROM ($merge_ride_updates)
)
SELECT
    month(pickup_ts)::INT AS pickup_month,
    count(*) FILTER (origin = 'before') AS rides_before,
    count(*) FILTER (origin = 'inserted') AS inserted,
    rides_before - count(*) FILTER (origin IN ('original', 'updated')) AS removed,
    count(*) FILTER (origin <> 'before') AS rides_after,
    coalesce(sum(round(total_amount * 100)::BIGINT) FILTER (origin = 'before'), 0)::BIGINT AS cents_before,
    coalesce(sum(round(total_amount * 100)::BIGINT) FILTER (origin <> 'before'), 0)::BIGINT AS cents_after
FROM states
WHERE year(pickup_ts) = 2025
GROUP BY pickup_month
