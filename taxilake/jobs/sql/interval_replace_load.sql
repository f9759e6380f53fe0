-- January to June files with June pickups replaced by every June pickup of any file.
SELECT * FROM yellow_trips
WHERE source_file BETWEEN 'yellow_tripdata_2024-01' AND 'yellow_tripdata_2024-06~'
  AND (tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2024-06-01'
       OR tpep_pickup_datetime >= TIMESTAMP '2024-07-01')
UNION ALL
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-06-01' AND tpep_pickup_datetime < TIMESTAMP '2024-07-01'
