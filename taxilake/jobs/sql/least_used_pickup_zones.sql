-- The five known pickup zones with the fewest yellow trips.
WITH c AS (SELECT PULocationID, count(*) AS trips FROM yellow_trips GROUP BY PULocationID)
SELECT c.PULocationID, CAST(c.trips AS BIGINT) AS trips, z.Borough, z.Zone, z.service_zone
FROM c JOIN taxi_zones z ON c.PULocationID = z.LocationID
ORDER BY c.trips, c.PULocationID
LIMIT 5
