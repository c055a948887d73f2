date_diff('second', date_trunc('second', pickup_ts), date_trunc('second', dropoff_ts))
