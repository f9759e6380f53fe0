-- Custom check: count(*) > 1 over yellow trips must equal 1.
SELECT 'row_count_above_one' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(CASE WHEN CAST(count(*) > 1 AS INTEGER) = 1 THEN 0 ELSE 1 END AS BIGINT) AS violations,
       CAST(count(*) > 1 AS INTEGER) = 1 AS passed
FROM yellow_trips
