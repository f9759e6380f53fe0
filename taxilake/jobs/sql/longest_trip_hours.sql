-- Longest yellow trip in hours from whole epoch seconds.
SELECT max(CAST(epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)) AS DOUBLE) / 3600.0) AS max_duration_hours
FROM yellow_trips
