SELECT
    file_month,
    count(*) AS row_count,
    count(*) FILTER (NOT $passes_rules) AS failed_rows,
    failed_rows / row_count AS failed_share,
    row_count - count(DISTINCT struct_pack($ride_key)) AS duplicate_rows,
    if(failed_rows * 100 > row_count * 8, 'hold', 'publish') AS verdict,
    if(verdict = 'hold', 0, row_count) AS published_rows
FROM rides
GROUP BY file_month
