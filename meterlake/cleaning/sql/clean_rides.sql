SELECT *, $derived_columns
FROM rides
WHERE $passes_rules
QUALIFY row_number() OVER (PARTITION BY $ride_key ORDER BY row_id) = 1
