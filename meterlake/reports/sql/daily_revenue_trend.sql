WITH daily AS (
    SELECT
        day::DATE AS pickup_date,
        count(row_id) AS total_rides,
        coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT AS revenue_cents
    FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) days(day)
    LEFT JOIN ($clean_rides) ON pickup_ts::DATE = day::DATE
    GROUP BY ALL
)
SELECT
    *,
    if(pickup_date > DATE '2025-01-06', avg(revenue_cents) OVER (ORDER BY pickup_date ROWS 6 PRECEDING), NULL) AS avg_7d_cents,
    sum(revenue_cents) OVER (ORDER BY pickup_date)::BIGINT AS ytd_cents,
    revenue_cents / nullif(lag(revenue_cents, 7) OVER (ORDER BY pickup_date), 0) AS week_ratio
FROM daily
