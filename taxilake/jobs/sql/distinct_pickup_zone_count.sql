-- Distinct non-NULL pickup zones.
SELECT CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_pickup_zones FROM yellow_trips
