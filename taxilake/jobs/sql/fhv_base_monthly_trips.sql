-- For-hire trips per dispatch base and pickup month.
WITH s AS (
  SELECT dispatching_base_num,
         CAST(strptime(substr(replace(pickup_datetime, 'T', ' '), 1, 19), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_datetime,
         PUlocationID, SR_Flag
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL)
SELECT dispatching_base_num, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips, CAST(count(PUlocationID) AS BIGINT) AS with_pickup_zone,
       CAST(count(*) FILTER (WHERE SR_Flag = 1) AS BIGINT) AS shared_rides
FROM s GROUP BY 1, 2, 3
