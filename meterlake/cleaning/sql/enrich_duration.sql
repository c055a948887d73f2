SELECT row_id, trip_minutes FROM (SELECT row_id, $derived_columns FROM rides)
