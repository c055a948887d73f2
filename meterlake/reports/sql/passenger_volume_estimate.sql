WITH filled AS (
    SELECT
        pickup_month,
        passenger_count,
        if(count(passenger_count) OVER cell >= 5, avg(passenger_count) OVER cell, avg(passenger_count) OVER ()) AS usual
    FROM ($clean_rides)
    WHERE pickup_year = 2025
    WINDOW cell AS (PARTITION BY pu_location_id, hour(pickup_ts))
)
SELECT
    pickup_month,
    count(*) AS total_rides,
    count(*) - count(passenger_count) AS filled_rides,
    coalesce(sum(passenger_count), 0)::BIGINT AS reported_passengers,
    sum(coalesce(passenger_count, usual)) AS estimated_passengers
FROM filled
GROUP BY ALL
