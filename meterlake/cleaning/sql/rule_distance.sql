SELECT * FROM rides WHERE trip_distance > 0
