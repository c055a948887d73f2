WITH reports AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY pickup_ts, dropoff_ts, pu_location_id, do_location_id ORDER BY row_id) AS turn
    FROM ($clean_rides)
)
SELECT
    pickup_year,
    pickup_month,
    count(*) AS total_rides,
    count(*) FILTER (turn = 2) AS shared_trips,
    count(*) FILTER (turn > 1) AS surplus_rides,
    coalesce(sum(round(total_amount * 100)::BIGINT) FILTER (turn > 1), 0)::BIGINT AS surplus_cents
FROM reports
GROUP BY ALL
