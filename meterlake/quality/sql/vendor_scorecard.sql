WITH judged AS (
    SELECT
        *,
        $passes_rules AS passes,
        row_id IN (SELECT row_id FROM ($clean_rides)) AS is_kept,
        [
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, cbd_congestion_fee
        ] AS charges
    FROM rides
)
SELECT
    vendor_id,
    year(pickup_ts)::INT AS pickup_year,
    month(pickup_ts)::INT AS pickup_month,
    count(*) AS row_count,
    count(*) FILTER (is_kept) AS clean_rides,
    count(*) FILTER (passes AND NOT is_kept) AS duplicate_rows,
    count(*) FILTER (NOT passes) AS rejected_rows,
    count(*) FILTER (pickup_ts < date_trunc('month', file_month)) AS late_rows,
    count(*) FILTER (
        round(total_amount * 100) <> list_sum([round(coalesce(charge, 0) * 100) FOR charge IN charges])
    ) AS misbilled_rows,
    count(*) FILTER (is_kept) / count(*) AS usable_share
FROM judged
GROUP BY 1, 2, 3
