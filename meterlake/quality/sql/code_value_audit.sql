WITH coded AS (
    SELECT
        vendor_id, file_month, 'payment_type' AS column_name, payment_type::VARCHAR AS stored_value,
        ['0', '1', '2', '3', '4'] AS codes
    FROM rides
    UNION ALL
    SELECT vendor_id, file_month, 'store_and_fwd_flag', store_and_fwd_flag, ['N', 'Y']
    FROM rides
)
SELECT
    vendor_id,
    column_name,
    stored_value,
    CASE
        WHEN stored_value IS NULL THEN 'missing'
        WHEN list_contains(codes, stored_value) THEN 'known'
        WHEN list_contains(codes, upper(trim(stored_value, ' '))) THEN 'untidy'
        ELSE 'unknown'
    END AS finding,
    count(*) AS row_count,
    min(file_month) AS first_file,
    max(file_month) AS last_file,
    count(*) / sum(count(*)) OVER (PARTITION BY vendor_id, column_name) AS vendor_share
FROM coded
GROUP BY vendor_id, column_name, stored_value, codes
