WITH updates AS ($understood_updates),
originals AS (SELECT *, struct_pack($ride_key) AS ride FROM ($dedup_first)),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY $ride_key ORDER BY issued_at, update_id)::INT AS version_no FROM updates
    UNION ALL BY NAME
    SELECT *, 0 AS version_no, false AS is_deleted
    FROM originals
    SEMI JOIN updates ON originals.ride IS NOT DISTINCT FROM updates.ride
)
SELECT
    $ride_key,
    version_no,
    update_id,
    issued_at AS valid_from,
    lead(issued_at) OVER (PARTITION BY $ride_key ORDER BY version_no) AS valid_to,
    is_deleted,
    if(is_deleted, NULL, fare_amount) AS fare_amount,
    if(is_deleted, NULL, tip_amount) AS tip_amount,
    if(is_deleted, NULL, total_amount) AS total_amount
FROM versions
