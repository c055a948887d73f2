SELECT
    pickup_year,
    pickup_month,
    count(*) AS rides_before,
    count(*) FILTER (pickup_year = 2025) AS rides_after,
    pickup_year = 2025 AS still_listed
FROM ($clean_rides)
GROUP BY pickup_year, pickup_month
