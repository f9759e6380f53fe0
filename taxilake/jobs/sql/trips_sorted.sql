-- All yellow trips in export order.
SELECT * FROM yellow_trips
ORDER BY PULocationID ASC NULLS FIRST, tpep_pickup_datetime ASC NULLS FIRST, fare_amount DESC NULLS LAST
