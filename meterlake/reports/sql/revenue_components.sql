WITH sums AS (
    SELECT
        pickup_month,
        component,
        coalesce(sum(round(amount * 100)::BIGINT), 0)::BIGINT AS amount_cents,
        count(*) FILTER (amount > 0) AS charged_rides,
        count(*) FILTER (amount IS NULL) AS unreported_rides
    FROM ($clean_rides) UNPIVOT INCLUDE NULLS (
        amount FOR component IN (
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, cbd_congestion_fee
        )
    )
    WHERE pickup_year = 2025
    GROUP BY ALL
)
SELECT *, amount_cents / nullif(sum(amount_cents) OVER (PARTITION BY pickup_month), 0) AS share FROM sums
