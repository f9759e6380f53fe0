-- Yellow trips per pickup zone, NULL as its own zone.
SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips FROM yellow_trips GROUP BY PULocationID
