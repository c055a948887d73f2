count(*) FILTER (trip_distance <= 0) AS invalid_distance,
count(*) FILTER (fare_amount < 0) AS negative_fare,
count(*) FILTER (coalesce(passenger_count, 0) = 0) AS no_passengers,
count(*) FILTER (dropoff_ts < pickup_ts) AS dropoff_before_pickup
