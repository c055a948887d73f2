WITH fares AS (
    SELECT row_id, pu_location_id, do_location_id, round(fare_amount * 100)::BIGINT AS fare_cents FROM ($clean_rides)
),
quartiles AS (
    SELECT
        pu_location_id,
        do_location_id,
        list(fare_cents ORDER BY fare_cents)[(count(*) + 3) // 4] AS q1_cents,
        list(fare_cents ORDER BY fare_cents)[(3 * count(*) + 3) // 4] AS q3_cents,
        greatest(q3_cents - q1_cents, 100) AS spread
    FROM fares
    GROUP BY pu_location_id, do_location_id
    HAVING count(*) >= 10
)
SELECT fares.*, q1_cents, q3_cents, if(fare_cents > q3_cents, 'high', 'low') AS direction
FROM fares
JOIN quartiles USING (pu_location_id, do_location_id)
WHERE fare_cents NOT BETWEEN q1_cents - 3 * spread AND q3_cents + 3 * spread
