-- Green rows in the fixed lake schema.
SELECT VendorID, make_timestamp(lpep_pickup_datetime // 1000) AS lpep_pickup_datetime,
       make_timestamp(lpep_dropoff_datetime // 1000) AS lpep_dropoff_datetime, store_and_fwd_flag,
       RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
       payment_type, trip_type, congestion_surcharge, CAST(NULL AS DOUBLE) AS airport_fee, source_file
FROM green_trips
