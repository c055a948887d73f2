WITH additions AS (
    SELECT
        pickup_month,
        greatest(date_diff('month', pickup_ts::DATE, file_month), 0)::INT AS months_late,
        count(*) AS added_rides,
        sum(round(coalesce(total_amount, 0) * 100)::BIGINT)::BIGINT AS added_cents
    FROM ($clean_rides)
    WHERE pickup_year = 2025
    GROUP BY 1, 2
)
SELECT
    *,
    sum(added_rides) OVER so_far / sum(added_rides) OVER whole AS rides_known,
    sum(added_cents) OVER so_far / nullif(sum(added_cents) OVER whole, 0) AS revenue_known
FROM additions
WINDOW whole AS (PARTITION BY pickup_month), so_far AS (PARTITION BY pickup_month ORDER BY months_late)
