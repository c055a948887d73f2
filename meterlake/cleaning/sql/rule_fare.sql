SELECT * FROM rides WHERE fare_amount >= 0
