WITH payments AS (
    SELECT
        *,
        struct_pack($ride_key) AS ride,
        abs(round(fare_amount * 100))::BIGINT AS cents,
        row_number() OVER (PARTITION BY $ride_key, cents, fare_amount < 0 ORDER BY row_id) AS turn
    FROM rides
    WHERE fare_amount <> 0
)
SELECT
    refund.row_id AS refund_row_id,
    charge.row_id AS charge_row_id,
    refund.cents AS refund_cents,
    refund.file_month = charge.file_month AS same_file
FROM (SELECT * FROM payments WHERE fare_amount < 0) refund
LEFT JOIN (SELECT * FROM payments WHERE fare_amount > 0) charge
    ON refund.ride IS NOT DISTINCT FROM charge.ride AND refund.cents = charge.cents AND refund.turn = charge.turn
