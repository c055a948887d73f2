SELECT
    file_month,
    pickup_period,
    date_diff('month', pickup_period, file_month)::INT AS months_late,
    CASE
        WHEN months_late IS NULL THEN 'unknown'
        WHEN months_late = 0 THEN 'on_time'
        WHEN months_late BETWEEN 1 AND 12 THEN 'late'
        ELSE 'stray'
    END AS timing,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS file_share
FROM (SELECT file_month, date_trunc('month', pickup_ts)::DATE AS pickup_period FROM rides)
GROUP BY file_month, pickup_period
