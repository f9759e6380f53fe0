-- Typed green trips with a vendor.
SELECT VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pickup_locationid, DOLocationID AS dropoff_locationid,
       make_timestamp(lpep_pickup_datetime // 1000) AS pickup_datetime, make_timestamp(lpep_dropoff_datetime // 1000) AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, trip_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(extra AS DECIMAL(38,9)) AS extra, CAST(mta_tax AS DECIMAL(38,9)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount, CAST(tolls_amount AS DECIMAL(38,9)) AS tolls_amount, CAST(ehail_fee AS DECIMAL(38,9)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(38,9)) AS improvement_surcharge, CAST(total_amount AS DECIMAL(38,9)) AS total_amount, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Other' END AS payment_type_description,
       CAST(NULL AS DECIMAL(38,9)) AS congestion_surcharge, CAST(NULL AS DECIMAL(38,9)) AS airport_fee
FROM green_trips WHERE VendorID IS NOT NULL
