SELECT row_id, pickup_ts::DATE AS pickup_date, year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month
FROM rides
