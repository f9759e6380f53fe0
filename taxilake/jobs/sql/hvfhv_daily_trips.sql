-- High-volume trips per licensee and pickup date.
SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE SR_Flag = 'Y') AS BIGINT) AS shared_rides,
       CAST(count(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS open_trips
FROM hvfhv_trips GROUP BY 1, 2
