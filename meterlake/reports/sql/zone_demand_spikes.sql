WITH daily AS ($daily_zone_pickups)
SELECT
    d.pu_location_id,
    d.pickup_date,
    d.total_pickups,
    coalesce(sum(earlier.total_pickups), 0) / 4 AS baseline,
    d.total_pickups / nullif(baseline, 0) AS spike_ratio
FROM daily d
LEFT JOIN daily earlier
    ON d.pu_location_id = earlier.pu_location_id AND d.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
WHERE d.pickup_date BETWEEN DATE '2025-01-29' AND DATE '2025-12-31' AND d.total_pickups >= 5
GROUP BY d.pu_location_id, d.pickup_date, d.total_pickups
HAVING d.total_pickups > 3 * baseline
