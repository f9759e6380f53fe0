-- Per fingerprint, the least row of the latest monthly file holding it.
WITH keyed AS (
  SELECT md5(coalesce(CAST(VendorID AS VARCHAR), '') || coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'), '') || coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S.%f'), '') || coalesce(CAST(PULocationID AS VARCHAR), '') || coalesce(CAST(DOLocationID AS VARCHAR), '') || coalesce(CAST(CAST(fare_amount AS DECIMAL(38,9)) AS VARCHAR), '') || coalesce(CAST(CAST(trip_distance AS DECIMAL(38,9)) AS VARCHAR), '')) AS unique_row_id, * FROM yellow_trips
), cut AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source_file, unique_row_id
      ORDER BY VendorID NULLS LAST, tpep_pickup_datetime NULLS LAST, tpep_dropoff_datetime NULLS LAST,
               passenger_count NULLS LAST, trip_distance NULLS LAST, RatecodeID NULLS LAST,
               store_and_fwd_flag NULLS LAST, PULocationID NULLS LAST, DOLocationID NULLS LAST,
               payment_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
               tip_amount NULLS LAST, tolls_amount NULLS LAST, improvement_surcharge NULLS LAST,
               total_amount NULLS LAST, congestion_surcharge NULLS LAST, airport_fee NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1
)
SELECT * EXCLUDE (rn, latest) FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_row_id ORDER BY source_file DESC) AS latest FROM cut
) WHERE latest = 1
