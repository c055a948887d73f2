SELECT * EXCLUDE (row_id, file_month) RENAME (
    vendor_id AS VendorID,
    pickup_ts AS tpep_pickup_datetime,
    dropoff_ts AS tpep_dropoff_datetime,
    rate_code_id AS RatecodeID,
    pu_location_id AS PULocationID,
    do_location_id AS DOLocationID,
    airport_fee AS Airport_fee,
    trip_minutes AS trip_duration_minutes,
    day_part AS pickup_time_of_day
)
FROM ($clean_rides)
