WITH judged AS (
    SELECT
        year(pickup_ts)::INT AS pickup_year,
        month(pickup_ts)::INT AS pickup_month,
        coalesce(round(total_amount * 100)::BIGINT, 0) AS cents,
        CASE
            WHEN NOT $passes_rules THEN 'rejected'
            WHEN row_id IN (SELECT row_id FROM ($clean_rides)) THEN 'processed'
            ELSE 'duplicate'
        END AS fate
    FROM rides
)
SELECT
    pickup_year,
    pickup_month,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'rejected') AS rejected_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'processed') AS processed_rows,
    sum(cents)::BIGINT AS raw_cents,
    sum(if(fate = 'rejected', cents, 0))::BIGINT AS rejected_cents,
    sum(if(fate = 'duplicate', cents, 0))::BIGINT AS duplicate_cents,
    sum(if(fate = 'processed', cents, 0))::BIGINT AS processed_cents
FROM judged
GROUP BY ALL
