WITH ranked AS (
    SELECT
        row_id,
        measure,
        amount,
        rank() OVER (PARTITION BY measure ORDER BY amount)
            + (count(*) OVER (PARTITION BY measure, amount) - 1) / 2 AS mean_rank
    FROM ($clean_rides) UNPIVOT (amount FOR measure IN (trip_distance, trip_minutes, fare_amount))
),
pairs(first_column, second_column) AS (
    VALUES ('trip_distance', 'trip_minutes'), ('trip_distance', 'fare_amount'), ('trip_minutes', 'fare_amount')
)
SELECT
    first_column,
    second_column,
    count(x.row_id) AS total_rides,
    nullif(corr(x.amount, y.amount), 'NaN'::DOUBLE) AS pearson,
    nullif(corr(x.mean_rank, y.mean_rank), 'NaN'::DOUBLE) AS spearman
FROM pairs
LEFT JOIN ranked x ON x.measure = first_column
LEFT JOIN ranked y ON y.measure = second_column AND y.row_id = x.row_id
GROUP BY ALL
