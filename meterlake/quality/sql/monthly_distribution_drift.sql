WITH binned AS (
    SELECT
        file_month,
        unnest(['trip_distance', 'payment_type', 'passenger_count', 'pickup_hour']) AS feature,
        unnest([
            CASE WHEN trip_distance <= 0 THEN 'none' WHEN trip_distance > 0 THEN $distance_range END,
            payment_type::VARCHAR,
            passenger_count::VARCHAR,
            hour(pickup_ts)::VARCHAR
        ]) AS bin
    FROM rides
),
months AS (
    SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous_month
    FROM (SELECT DISTINCT file_month FROM rides)
    QUALIFY previous_month IS NOT NULL
),
counts AS (
    SELECT
        m.file_month,
        feature,
        previous_month,
        count(*) FILTER (b.file_month = m.file_month) AS now,
        count(*) FILTER (b.file_month = previous_month) AS earlier
    FROM months m
    JOIN binned b ON b.file_month IN (m.file_month, previous_month)
    GROUP BY m.file_month, feature, previous_month, bin
),
shares AS (
    SELECT
        *,
        (now + 1) / (sum(now) OVER pair + count(*) OVER pair) AS p,
        (earlier + 1) / (sum(earlier) OVER pair + count(*) OVER pair) AS q
    FROM counts
    WINDOW pair AS (PARTITION BY file_month, feature)
)
SELECT file_month, feature, previous_month, count(*) AS bins, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
