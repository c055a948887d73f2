WITH documented AS (SELECT *, struct_pack($ride_key) AS ride FROM ($clean_rides)),
coded AS (SELECT *, struct_pack($ride_key) AS ride FROM ($transform_rides_as_coded))
SELECT
    d.pickup_year,
    d.pickup_month,
    count(*) AS documented_rides,
    count(c.row_id) AS coded_rides,
    sum(d.total_amount) AS documented_revenue,
    sum(c.total_amount) AS coded_revenue,
    count(*) FILTER (c.row_id IS NULL AND d.passenger_count IS NULL) AS lost_null_passengers,
    count(*) FILTER (c.row_id IS NULL AND d.fare_amount = 0) AS lost_zero_fare,
    count(*) FILTER (c.row_id IS NULL AND d.dropoff_ts = d.pickup_ts) AS lost_zero_duration
FROM documented d
LEFT JOIN coded c ON d.ride IS NOT DISTINCT FROM c.ride
GROUP BY ALL
