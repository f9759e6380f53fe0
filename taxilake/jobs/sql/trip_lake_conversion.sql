-- Yellow rows with the service, year and month of their source file.
SELECT *, 'yellow' AS service,
       CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 2) AS INTEGER) AS month
FROM yellow_trips
