coalesce(
    trip_distance > 0 AND fare_amount >= 0 AND dropoff_ts >= pickup_ts AND passenger_count IS DISTINCT FROM 0,
    false
)
