WITH counted AS (SELECT * FROM ($clean_rides) WHERE pickup_year = 2025 AND pu_location_id IS NOT NULL),
grid AS (
    SELECT pu_location_id, unnest(range(1, 13))::INT AS pickup_month FROM (SELECT DISTINCT pu_location_id FROM counted)
),
ranked AS (
    SELECT
        pu_location_id,
        pickup_month,
        count(row_id) AS total_pickups,
        rank() OVER (PARTITION BY pickup_month ORDER BY count(row_id) DESC)::INT AS demand_rank
    FROM grid
    LEFT JOIN counted USING (pu_location_id, pickup_month)
    GROUP BY pu_location_id, pickup_month
)
SELECT
    *,
    lag(demand_rank) OVER months - demand_rank AS rank_gain,
    total_pickups / nullif(lag(total_pickups) OVER months, 0) AS growth_ratio
FROM ranked
WINDOW months AS (PARTITION BY pu_location_id ORDER BY pickup_month)
