-- Green rows whose seven-field fingerprint first occurs in their own monthly file.
WITH stamped AS (
  SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '') || coalesce(strftime(make_timestamp(lpep_pickup_datetime // 1000), '%Y-%m-%d %H:%M:%S.%f'), '') || coalesce(strftime(make_timestamp(lpep_dropoff_datetime // 1000), '%Y-%m-%d %H:%M:%S.%f'), '') || coalesce(CAST(PULocationID AS VARCHAR), '') || coalesce(CAST(DOLocationID AS VARCHAR), '') || coalesce(CAST(CAST(fare_amount AS DECIMAL(38,9)) AS VARCHAR), '') || coalesce(CAST(CAST(trip_distance AS DECIMAL(38,9)) AS VARCHAR), '')) AS unique_row_id, source_file AS filename,
         CAST(VendorID AS VARCHAR) AS VendorID,
         make_timestamp(lpep_pickup_datetime // 1000) AS lpep_pickup_datetime,
         make_timestamp(lpep_dropoff_datetime // 1000) AS lpep_dropoff_datetime,
         store_and_fwd_flag, CAST(RatecodeID AS VARCHAR) AS RatecodeID,
         CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
         CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
         CAST(payment_type AS INTEGER) AS payment_type, CAST(trip_type AS INTEGER) AS trip_type,
         congestion_surcharge
  FROM green_trips
)
SELECT * EXCLUDE (first_file)
FROM (SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file FROM stamped)
WHERE filename = first_file
