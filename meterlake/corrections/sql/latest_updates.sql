SELECT *, NOT is_deleted AND $passes_rules AS stands
FROM ($understood_updates)
QUALIFY row_number() OVER (PARTITION BY $ride_key ORDER BY issued_at DESC, update_id DESC) = 1
