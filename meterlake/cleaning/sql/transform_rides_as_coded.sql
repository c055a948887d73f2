SELECT * EXCLUDE (file_month), $derived_columns
FROM ($clean_as_coded)
QUALIFY row_number() OVER (PARTITION BY $ride_key ORDER BY row_id) = 1
