SELECT * FROM rides WHERE dropoff_ts >= pickup_ts
