WITH states AS (
    SELECT $ride_key, NULL::DATE AS issued_month, round(coalesce(total_amount, 0) * 100)::BIGINT AS cents
    FROM ($clean_rides)
    UNION ALL
    SELECT
        $ride_key,
        date_trunc('month', issued_at)::DATE AS issued_month,
        CASE WHEN NOT is_deleted AND $passes_rules THEN round(coalesce(total_amount, 0) * 100)::BIGINT END
    FROM ($understood_updates)
    QUALIFY row_number() OVER (PARTITION BY $ride_key, issued_month ORDER BY issued_at DESC, update_id DESC) = 1
),
changes AS (
    SELECT
        month(pickup_ts)::INT AS pickup_month,
        issued_month,
        count(*) FILTER (old_cents IS NULL AND cents IS NOT NULL) AS inserted,
        count(*) FILTER (old_cents IS NOT NULL AND cents IS NULL) AS removed,
        count(*) FILTER (old_cents <> cents) AS repriced,
        sum(coalesce(cents, 0) - coalesce(old_cents, 0))::BIGINT AS cents_change
    FROM (SELECT *, lag(cents) OVER (PARTITION BY $ride_key ORDER BY issued_month NULLS FIRST) AS old_cents FROM states)
    WHERE year(pickup_ts) = 2025
    GROUP BY 1, 2
)
SELECT
    *,
    (sum(inserted - removed) OVER so_far)::BIGINT AS total_rides,
    (sum(cents_change) OVER so_far)::BIGINT AS total_cents
FROM changes
WINDOW so_far AS (PARTITION BY pickup_month ORDER BY issued_month NULLS FIRST)
