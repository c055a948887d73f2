SELECT
    row_id,
    file_month,
    concat_ws(
        ',',
        if(trip_distance > 0, NULL, 'distance'),
        if(fare_amount >= 0, NULL, 'fare'),
        if(dropoff_ts >= pickup_ts, NULL, 'time_order'),
        if(passenger_count = 0, 'passengers', NULL)
    ) AS reasons,
    NULL::BIGINT AS kept_row_id
FROM rides
WHERE NOT $passes_rules
UNION ALL
SELECT row_id, file_month, 'duplicate', min(row_id) OVER (PARTITION BY $ride_key) AS kept_row_id
FROM rides
WHERE $passes_rules
QUALIFY row_id > kept_row_id
