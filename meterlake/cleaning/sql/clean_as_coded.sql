SELECT * FROM rides WHERE trip_distance > 0 AND fare_amount > 0 AND dropoff_ts > pickup_ts AND passenger_count <> 0
