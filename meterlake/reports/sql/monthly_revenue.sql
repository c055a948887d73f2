SELECT pickup_month, count(*) AS total_rides, round(sum(r.total_amount), 2) AS total_amount, round(avg(r.total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_amount
FROM ($clean_rides) r
WHERE pickup_year = 2025
GROUP BY ALL
ORDER BY ALL
