-- Duration anomalies per monthly yellow file.
WITH d AS (
  SELECT source_file,
         CAST(epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)) AS DOUBLE) / 3600.0 AS h
  FROM yellow_trips)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE h < 0) AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE h = 0) AS BIGINT) AS zero,
       CAST(count(*) FILTER (WHERE h > 24) AS BIGINT) AS over_a_day,
       min(h) AS min_hours, max(h) AS max_hours
FROM d GROUP BY 1
