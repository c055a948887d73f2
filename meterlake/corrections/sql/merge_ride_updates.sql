WITH stored AS (SELECT *, struct_pack($ride_key) AS ride FROM ($clean_rides)),
latest AS ($latest_updates),
merged AS (
    SELECT stored.*, 'original' AS origin FROM stored ANTI JOIN latest ON stored.ride IS NOT DISTINCT FROM latest.ride
    UNION ALL BY NAME
    SELECT latest.*, if(stored.row_id IS NULL, 'inserted', 'updated') AS origin
    FROM latest
    LEFT JOIN stored ON stored.ride IS NOT DISTINCT FROM latest.ride
    WHERE stands
)
SELECT
    vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag,
    pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, origin, update_id
FROM merged
