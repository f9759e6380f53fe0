-- Seven-field trip identities held by more than one yellow row.
WITH g AS (
  SELECT count(*) AS n FROM yellow_trips
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance
)
SELECT 'unique' AS check_name,
       'VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID,fare_amount,trip_distance' AS column_name,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM g
