SELECT DISTINCT *, lower(trim(change_type, ' ')) = 'delete' AS is_deleted, struct_pack($ride_key) AS ride
FROM ride_updates
WHERE lower(trim(change_type, ' ')) IN ('upsert', 'delete')
