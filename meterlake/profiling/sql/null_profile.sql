SELECT column_name, null_count, null_count / nullif(($row_count), 0) AS null_share
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id, file_month))) AS "\0" FROM rides)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
