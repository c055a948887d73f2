SELECT 'nulls' AS metric, column_name, null_count::DOUBLE AS value FROM ($null_profile)
UNION ALL
SELECT metric, column_name, value FROM ($numeric_summary) UNPIVOT INCLUDE NULLS (value FOR metric IN (count, mean, stddev, min, max))
UNION ALL
SELECT metric, '*', value FROM ($quality_checks) UNPIVOT (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT metric, '*', value FROM ($duplicate_count) UNPIVOT (value FOR metric IN (row_count AS "rows", duplicates))
