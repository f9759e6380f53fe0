-- Per identity: distinct values, values that repeat, surplus rows, and values whose rows differ beyond their file.
WITH whole AS (
    SELECT * EXCLUDE (source_file), count(*) AS copies FROM yellow_trips GROUP BY ALL
), groups AS (
    SELECT 'file_load' AS identity, count(*) AS versions, sum(copies) AS n FROM whole
    GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance
    UNION ALL
    SELECT 'warehouse_load', count(*), sum(copies) FROM whole
    GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID
    UNION ALL
    SELECT 'fact', count(*), sum(copies) FROM whole
    GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, total_amount
    UNION ALL
    SELECT 'staging', count(*), sum(copies) FROM whole
    GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount
)
SELECT identity, count(*) AS distinct_trips, count(*) FILTER (n > 1) AS repeated_trips, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows,
       count(*) FILTER (versions > 1) AS conflicting_trips, count(*) FILTER (n > 1) = 0 AS is_unique
FROM groups GROUP BY identity
