-- Rows of the November 2024 to January 2025 files of both services in ingestion form.
WITH r AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID AS pu_location_id,
         DOLocationID AS do_location_id, fare_amount, 'yellow' AS taxi_type, payment_type, source_file FROM yellow_trips
  UNION ALL
  SELECT make_timestamp(lpep_pickup_datetime // 1000), make_timestamp(lpep_dropoff_datetime // 1000),
         PULocationID, DOLocationID, fare_amount, 'green', payment_type, source_file FROM green_trips
)
SELECT * EXCLUDE (source_file) FROM r
WHERE substr(regexp_extract(source_file, '(\d{4}-\d{2})', 1), 1, 7) IN ('2024-11', '2024-12', '2025-01')
