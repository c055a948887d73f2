WITH ends AS (
    SELECT pu_location_id AS location_id, hour(pickup_ts)::INT AS hour_of_day, -1 AS change FROM ($clean_rides)
    UNION ALL
    SELECT do_location_id, hour(dropoff_ts)::INT, 1 FROM ($clean_rides)
),
grid AS (
    SELECT location_id, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT DISTINCT location_id FROM ends WHERE location_id IS NOT NULL)
)
SELECT
    location_id,
    hour_of_day,
    count(*) FILTER (change = -1) AS departures,
    count(*) FILTER (change = 1) AS arrivals,
    arrivals - departures AS net_flow,
    sum(net_flow) OVER (PARTITION BY location_id ORDER BY hour_of_day)::BIGINT AS running_net
FROM grid
LEFT JOIN ends USING (location_id, hour_of_day)
GROUP BY location_id, hour_of_day
