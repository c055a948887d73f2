WITH billed AS (
    SELECT
        pickup_month,
        coalesce(round(total_amount * 100), 0)::BIGINT AS cents,
        row_id IN (SELECT charge_row_id FROM ($refund_matching) WHERE charge_row_id IS NOT NULL) AS refunded
    FROM ($clean_rides)
    WHERE pickup_year = 2025
)
SELECT
    pickup_month,
    count(*) AS total_rides,
    count(*) FILTER (refunded) AS refunded_rides,
    sum(cents)::BIGINT AS billed_cents,
    coalesce(sum(cents) FILTER (refunded), 0)::BIGINT AS refunded_cents,
    coalesce(sum(cents) FILTER (NOT refunded), 0)::BIGINT AS net_cents
FROM billed
GROUP BY ALL
