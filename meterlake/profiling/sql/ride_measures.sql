-- One row of nulls, which no statistic counts, keeps every column listed when there are no rides.
SELECT file_month, column_name, amount
FROM (FROM rides UNION ALL BY NAME SELECT NULL::DOUBLE AS passenger_count) UNPIVOT INCLUDE NULLS (
    amount FOR column_name IN (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
    )
)
