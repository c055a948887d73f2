SELECT * FROM rides WHERE passenger_count IS DISTINCT FROM 0
