-- Not-null and unique checks of the payment lookup id.
SELECT 'not_null' AS check_name, 'payment_type_id' AS column_name,
       CAST(count(*) FILTER (WHERE payment_type_id IS NULL) AS BIGINT) AS violations,
       count(*) FILTER (WHERE payment_type_id IS NULL) = 0 AS passed
FROM payment_types
UNION ALL
SELECT 'unique', 'payment_type_id', CAST(count(*) AS BIGINT), count(*) = 0
FROM (SELECT payment_type_id FROM payment_types GROUP BY 1 HAVING count(*) > 1)
