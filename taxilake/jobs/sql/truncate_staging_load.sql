-- The May yellow file loaded into the staging columns.
SELECT CAST(NULL AS VARCHAR) AS unique_row_id, CAST(NULL AS VARCHAR) AS filename,
       CAST(VendorID AS VARCHAR) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
         CAST(CAST(RatecodeID AS BIGINT) AS VARCHAR) AS RatecodeID, store_and_fwd_flag,
         CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
         CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-05.csv.gz'
