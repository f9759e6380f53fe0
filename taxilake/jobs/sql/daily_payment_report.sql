-- Daily trips, total and average fare per taxi type and payment name for June 2024.
WITH staged AS (
WITH r AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID AS pu_location_id,
         DOLocationID AS do_location_id, fare_amount, 'yellow' AS taxi_type, payment_type, source_file FROM yellow_trips
  UNION ALL
  SELECT make_timestamp(lpep_pickup_datetime // 1000), make_timestamp(lpep_dropoff_datetime // 1000),
         PULocationID, DOLocationID, fare_amount, 'green', payment_type, source_file FROM green_trips
), named AS (
  SELECT r.*, p.payment_type_name FROM r LEFT JOIN payment_types p ON r.payment_type = p.payment_type_id
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-06-01' AND tpep_dropoff_datetime < TIMESTAMP '2024-07-01'
)
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type,
       payment_type_name
FROM (SELECT *, row_number() OVER (
        PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type
        ORDER BY payment_type_name NULLS LAST) AS rn FROM named)
WHERE rn = 1
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
       CAST(count(*) AS BIGINT) AS trip_count, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM staged
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-06-01' AND tpep_pickup_datetime < TIMESTAMP '2024-07-01'
GROUP BY 1, 2, 3
