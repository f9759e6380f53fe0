-- Rows per monthly file by where their pickup lies relative to the file's month.
WITH t AS (
  SELECT 'yellow' AS service, source_file, tpep_pickup_datetime AS pickup FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, make_timestamp(lpep_pickup_datetime // 1000) FROM green_trips
), m AS (
  SELECT service, source_file, pickup,
         CAST(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01' AS DATE) AS file_month,
         CAST(date_trunc('month', pickup) AS DATE) AS pickup_month
  FROM t
)
SELECT service, source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE pickup_month = file_month) AS BIGINT) AS in_month,
       CAST(count(*) FILTER (WHERE pickup_month = file_month - INTERVAL 1 MONTH) AS BIGINT) AS earlier_month,
       CAST(count(*) FILTER (WHERE pickup_month IS DISTINCT FROM file_month
                              AND pickup_month IS DISTINCT FROM CAST(file_month - INTERVAL 1 MONTH AS DATE)) AS BIGINT) AS other_time,
       max(pickup) AS last_pickup
FROM m GROUP BY 1, 2
