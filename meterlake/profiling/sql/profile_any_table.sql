WITH summary AS (
    SELECT column_name, $statistics_of_amount
    FROM (FROM lineitem UNION ALL BY NAME SELECT NULL AS l_quantity)
    UNPIVOT INCLUDE NULLS (amount FOR column_name IN (l_quantity, l_extendedprice, l_discount, l_tax))
    GROUP BY ALL
)
SELECT metric, column_name, value FROM summary UNPIVOT INCLUDE NULLS (value FOR metric IN (count, mean, stddev, min, max))
UNION ALL
SELECT 'nulls', column_name, value
FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM lineitem) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'rows', '*', count(*) FROM lineitem
UNION ALL
SELECT 'duplicates', '*', count(*) - count(DISTINCT struct_pack(l_orderkey, l_linenumber)) FROM lineitem
