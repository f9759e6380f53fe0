-- Distinct pickup zones beside rows with a dropoff zone.
SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_pickup_zones,
       CAST(count(DOLocationID) AS BIGINT) AS dropoff_zone_rows
FROM yellow_trips
