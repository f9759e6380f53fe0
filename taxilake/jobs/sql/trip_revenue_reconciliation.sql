-- Raw rows less rows without vendor less repeats of a trip are the trip fact, in trips and in amounts.
WITH every AS (
    SELECT 'Green' AS service_type, VendorID, make_timestamp(lpep_pickup_datetime // 1000) AS pickup, make_timestamp(lpep_dropoff_datetime // 1000) AS dropoff,
           PULocationID, DOLocationID, CAST(total_amount AS DECIMAL(38,9)) AS amount
    FROM green_trips
    UNION ALL
    SELECT 'Yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, CAST(total_amount AS DECIMAL(38,9))
    FROM yellow_trips
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY service_type, VendorID, pickup, dropoff, PULocationID, DOLocationID, amount) AS copy FROM every
)
SELECT service_type, strftime(pickup, '%Y-%m') AS pickup_month, count(*) AS raw_trips,
       count(*) FILTER (VendorID IS NULL) AS no_vendor_trips, count(*) FILTER (VendorID IS NOT NULL AND copy > 1) AS repeated_trips,
       count(*) FILTER (VendorID IS NOT NULL AND copy = 1) AS fact_trips, coalesce(sum(amount), 0) AS raw_amount,
       coalesce(sum(amount) FILTER (VendorID IS NULL), 0) AS no_vendor_amount,
       coalesce(sum(amount) FILTER (VendorID IS NOT NULL AND copy > 1), 0) AS repeated_amount,
       coalesce(sum(amount) FILTER (VendorID IS NOT NULL AND copy = 1), 0) AS fact_amount
FROM numbered GROUP BY ALL
