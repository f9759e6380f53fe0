-- Declared column checks of the yellow trip table.
SELECT check_name, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
SELECT 'not_null' AS check_name, 'tpep_pickup_datetime' AS column_name, CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS BIGINT) AS violations FROM yellow_trips
UNION ALL SELECT 'not_null', 'VendorID', count(*) FILTER (WHERE VendorID IS NULL) FROM yellow_trips
UNION ALL SELECT 'not_null', 'PULocationID', count(*) FILTER (WHERE PULocationID IS NULL) FROM yellow_trips
UNION ALL SELECT 'positive', 'passenger_count', count(*) FILTER (WHERE passenger_count <= 0) FROM yellow_trips
UNION ALL SELECT 'non_negative', 'fare_amount', count(*) FILTER (WHERE fare_amount < 0) FROM yellow_trips
UNION ALL SELECT 'non_negative', 'total_amount', count(*) FILTER (WHERE total_amount < 0) FROM yellow_trips
UNION ALL SELECT 'accepted_values', 'payment_type', count(*) FILTER (WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) FROM yellow_trips
UNION ALL SELECT 'accepted_values', 'store_and_fwd_flag', count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) FROM yellow_trips
)
