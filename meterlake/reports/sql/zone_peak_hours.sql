WITH hourly AS (
    SELECT
        pu_location_id,
        if(isodow(pickup_ts) > 5, 'weekend', 'weekday') AS day_type,
        hour(pickup_ts)::INT AS peak_hour,
        count(*) AS peak_rides
    FROM ($clean_rides)
    WHERE pu_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    pu_location_id,
    day_type,
    sum(peak_rides) OVER (PARTITION BY pu_location_id, day_type)::BIGINT AS total_rides,
    peak_hour,
    peak_rides,
    peak_rides / total_rides AS peak_share
FROM hourly
QUALIFY row_number() OVER (PARTITION BY pu_location_id, day_type ORDER BY peak_rides DESC, peak_hour) = 1
