WITH issues AS (
    SELECT *, unnest(['built', 'corrected']) AS stage FROM rides
    UNION ALL
    SELECT *, 'reloaded' FROM rides WHERE file_month NOT IN (SELECT file_month FROM reissued_rides)
    UNION ALL
    SELECT *, 'reloaded' FROM reissued_rides
),
stored AS (
    SELECT stage, pickup_ts, total_amount, struct_pack($ride_key) AS ride
    FROM issues
    WHERE $passes_rules
    QUALIFY row_number() OVER (PARTITION BY stage, $ride_key ORDER BY file_month, row_id) = 1
),
latest AS (SELECT *, unnest(['corrected', 'reloaded']) AS stage FROM ($latest_updates)),
merged AS (
    SELECT stage, pickup_ts, total_amount, false AS corrected
    FROM stored
    ANTI JOIN latest ON stored.stage = latest.stage AND stored.ride IS NOT DISTINCT FROM latest.ride
    UNION ALL
    SELECT stage, pickup_ts, total_amount, true FROM latest WHERE stands
)
SELECT
    stage,
    year(pickup_ts)::INT AS pickup_year,
    month(pickup_ts)::INT AS pickup_month,
    count(*) AS total_rides,
    count(*) FILTER (corrected) AS corrected_rides,
    sum(coalesce(round(total_amount * 100), 0))::BIGINT AS revenue_cents
FROM merged
GROUP BY ALL
