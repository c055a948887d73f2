WITH RECURSIVE points AS (
    SELECT *, struct_pack(vendor_id, pu_location_id, do_location_id, trip_distance, fare_amount) AS alike
    FROM ($clean_rides)
),
links AS (
    SELECT a.row_id AS a, b.row_id AS b
    FROM points a
    JOIN points b ON a.alike IS NOT DISTINCT FROM b.alike
    WHERE a.row_id <> b.row_id
        AND abs(epoch_us(a.pickup_ts) - epoch_us(b.pickup_ts)) <= 60000000
        AND abs(epoch_us(a.dropoff_ts) - epoch_us(b.dropoff_ts)) <= 60000000
),
reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT a AS row_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
