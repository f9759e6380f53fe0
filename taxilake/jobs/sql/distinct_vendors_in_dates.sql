-- Distinct vendors of trips dropped off from 2024-03-01 to 2024-03-15.
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
