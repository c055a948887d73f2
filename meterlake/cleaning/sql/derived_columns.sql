round($trip_seconds / 60, 2) AS trip_minutes,
['night', 'morning', 'afternoon', 'evening'][hour(pickup_ts) // 6 + 1] AS day_part,
year(pickup_ts)::INT AS pickup_year,
month(pickup_ts)::INT AS pickup_month
