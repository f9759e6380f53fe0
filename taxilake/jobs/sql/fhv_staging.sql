-- Typed for-hire dispatches with a base; the written wall clock counts, an offset is ignored.
SELECT dispatching_base_num, CAST(replace(left(pickup_datetime, 19), 'T', ' ') AS TIMESTAMP) AS pickup_datetime,
       CAST(replace(left(dropOff_datetime, 19), 'T', ' ') AS TIMESTAMP) AS dropoff_datetime,
       PUlocationID AS pickup_location_id, DOlocationID AS dropoff_location_id, SR_Flag AS sr_flag,
       Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
