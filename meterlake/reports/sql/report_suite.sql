SELECT 'day_part' AS report, row_number() OVER (ORDER BY total_rides DESC, day_part)::INT AS line_no, day_part AS group_key, total_rides
FROM ($demand_by_day_part)
UNION ALL
SELECT 'hour', row_number() OVER (ORDER BY pickup_hour)::INT, pickup_hour::VARCHAR, total_rides
FROM ($rides_by_hour)
UNION ALL
SELECT 'zone', row_number() OVER (ORDER BY total_pickups DESC, pu_location_id NULLS FIRST)::INT, pu_location_id::VARCHAR, total_pickups
FROM ($pickup_zone_demand)
UNION ALL
SELECT 'distance', row_number() OVER (ORDER BY total_rides DESC, distance_range)::INT, distance_range, total_rides
FROM ($fare_by_distance_band)
UNION ALL
SELECT 'month', row_number() OVER (ORDER BY pickup_month)::INT, pickup_month::VARCHAR, total_rides
FROM ($monthly_revenue)
