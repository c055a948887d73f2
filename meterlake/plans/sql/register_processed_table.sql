SELECT
    'pickup_year=' || pickup_year || '/pickup_month=' || pickup_month AS partition_spec,
    pickup_year,
    pickup_month,
    count(*) AS total_rides
FROM ($clean_rides)
GROUP BY ALL
