SELECT
    count(*) AS row_count,
    count(DISTINCT struct_pack($ride_key)) AS distinct_keys,
    row_count - distinct_keys AS duplicates
FROM rides
