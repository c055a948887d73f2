SELECT
    payment_type,
    day_part,
    count(*) AS total_rides,
    count(*) FILTER (tip_amount > 0) AS tipped_rides,
    count(*) / sum(count(*)) OVER (PARTITION BY day_part) AS payment_share,
    sum(tip_amount) / nullif(sum(fare_amount) FILTER (tip_amount IS NOT NULL), 0) AS tip_rate
FROM ($clean_rides)
GROUP BY payment_type, day_part
