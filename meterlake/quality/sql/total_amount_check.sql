WITH billed AS (
    SELECT
        *,
        [
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, cbd_congestion_fee
        ] AS charges
    FROM rides
)
SELECT
    vendor_id,
    (round(total_amount * 100) - list_sum([round(coalesce(charge, 0) * 100) FOR charge IN charges]))::BIGINT AS gap_cents,
    count(*) AS row_count,
    count(*) FILTER (list_count(charges) < 9) AS rows_with_null_charge,
    min(row_id) AS first_row_id
FROM billed
GROUP BY ALL
