WITH routes AS (
    SELECT
        pu_location_id,
        do_location_id,
        count(*) AS total_rides,
        avg(fare_amount) AS avg_fare,
        median(trip_minutes) AS median_minutes
    FROM ($clean_rides)
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT there.*, coalesce(back.total_rides, 0) AS return_rides
FROM routes there
LEFT JOIN routes back ON there.pu_location_id = back.do_location_id AND there.do_location_id = back.pu_location_id
