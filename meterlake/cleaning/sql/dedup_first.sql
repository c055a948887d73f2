SELECT * FROM rides QUALIFY row_number() OVER (PARTITION BY $ride_key ORDER BY row_id) = 1
