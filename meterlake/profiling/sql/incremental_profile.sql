SELECT
    months.file_month,
    column_name,
    count(*) - count(amount) AS null_count,
    count(amount) AS value_count,
    avg(amount) AS mean_value,
    stddev_samp(amount) AS stddev_value,
    min(amount) AS min_value,
    max(amount) AS max_value
FROM (SELECT DISTINCT file_month FROM rides) months
JOIN ($ride_measures) measures ON measures.file_month <= months.file_month
GROUP BY ALL
