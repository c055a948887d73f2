SELECT row_id, day_part FROM (SELECT row_id, $derived_columns FROM rides)
