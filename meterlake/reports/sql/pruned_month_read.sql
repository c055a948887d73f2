SELECT
    pickup_ts::DATE AS pickup_date,
    count(*) AS total_rides,
    sum(total_amount) AS revenue,
    count(DISTINCT pu_location_id) AS pickup_zones
FROM ($clean_rides)
WHERE pickup_year = 2025 AND pickup_month = 3
GROUP BY ALL
