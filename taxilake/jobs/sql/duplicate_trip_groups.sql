-- Yellow trip identities held by two or more rows.
WITH whole AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
         fare_amount, trip_distance, source_file, count(*) AS copies
  FROM yellow_trips
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
           fare_amount, trip_distance, source_file, passenger_count, RatecodeID, store_and_fwd_flag,
           payment_type, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, airport_fee
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance,
       CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count,
       min(source_file) AS first_file, max(source_file) AS last_file,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies
FROM whole
GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance
HAVING sum(copies) >= 2
