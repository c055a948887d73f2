vendor_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id
