WITH numbered AS (
    SELECT row_number() OVER (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime, VendorID NULLS LAST, PULocationID NULLS LAST,
                              DOLocationID NULLS LAST, CAST(total_amount AS DECIMAL(38,9)) NULLS LAST, source_file) AS entry_no,
           tpep_pickup_datetime, tpep_dropoff_datetime, VendorID, PULocationID, DOLocationID,
           CAST(total_amount AS DECIMAL(38,9)) AS total_amount, source_file
    FROM yellow_trips
)
SELECT *, CAST(coalesce(sum(total_amount) OVER (ORDER BY entry_no), 0) AS DECIMAL(38,9)) AS running_total FROM numbered
