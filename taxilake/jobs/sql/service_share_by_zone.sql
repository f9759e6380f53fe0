WITH every AS (
    SELECT 'yellow' AS service, CAST(VendorID AS VARCHAR) AS company, tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS dof
    FROM yellow_trips
    UNION
    SELECT 'green', CAST(VendorID AS VARCHAR), make_timestamp(lpep_pickup_datetime // 1000),
           make_timestamp(lpep_dropoff_datetime // 1000), PULocationID, DOLocationID
    FROM green_trips
    UNION
    SELECT 'fhv', dispatching_base_num, CAST(substr(replace(pickup_datetime, 'T', ' '), 1, 19) AS TIMESTAMP),
           CAST(substr(replace(dropOff_datetime, 'T', ' '), 1, 19) AS TIMESTAMP), PUlocationID, DOlocationID
    FROM fhv_trips
    UNION
    SELECT 'hvfhv', hvfhs_license_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID
    FROM hvfhv_trips
), counts AS (
    SELECT strftime(pickup, '%Y-%m') AS pickup_month, pu AS pickup_location_id, service, count(*) AS trips
    FROM every WHERE company IS NOT NULL GROUP BY ALL
)
SELECT pickup_month, pickup_location_id, service, z.Zone AS pickup_zone, z.Borough AS pickup_borough, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_month, pickup_location_id) AS trip_share
FROM counts LEFT JOIN taxi_zones z ON z.LocationID = pickup_location_id
