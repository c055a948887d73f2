SELECT
    pu_location_id,
    day_part,
    row_number() OVER (PARTITION BY pu_location_id, day_part ORDER BY count(*) DESC, do_location_id)::INT AS place,
    do_location_id,
    count(*) AS total_rides,
    count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id, day_part) AS share
FROM ($clean_rides)
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, day_part, do_location_id
QUALIFY place <= 3
