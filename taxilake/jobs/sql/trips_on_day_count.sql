-- Yellow trips picked up on 2024-11-15.
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-11-15 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2024-11-16 00:00:00'
