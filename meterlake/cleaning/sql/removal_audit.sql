SELECT
    count(*) AS input_rows,
    count(*) FILTER ((trip_distance > 0) IS NOT TRUE) AS failed_distance,
    count(*) FILTER ((fare_amount >= 0) IS NOT TRUE) AS failed_fare,
    count(*) FILTER ((dropoff_ts >= pickup_ts) IS NOT TRUE) AS failed_time_order,
    count(*) FILTER (passenger_count = 0) AS failed_passengers,
    count(*) FILTER (NOT $passes_rules) AS removed_by_rules,
    count(*) FILTER ($passes_rules) - (SELECT count(*) FROM ($clean_rides)) AS removed_as_duplicates,
    (SELECT count(*) FROM ($clean_rides)) AS output_rows
FROM rides
