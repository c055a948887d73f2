SELECT
    vendor_id,
    lag(pickup_ts) OVER (PARTITION BY vendor_id ORDER BY pickup_ts) AS silent_from,
    pickup_ts AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS silent_hours
FROM (SELECT DISTINCT vendor_id, pickup_ts FROM rides WHERE vendor_id IS NOT NULL AND year(pickup_ts) = 2025)
QUALIFY silent_hours >= 6
