SELECT
    $ride_key,
    update_id,
    issued_at,
    is_deleted,
    if(is_deleted, NULL, passenger_count) AS passenger_count,
    if(is_deleted, NULL, trip_distance) AS trip_distance,
    if(is_deleted, NULL, fare_amount) AS fare_amount,
    if(is_deleted, NULL, total_amount) AS total_amount,
    if(is_deleted, NULL, remark) AS remark
FROM ($latest_updates)
