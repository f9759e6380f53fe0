-- The four trip tables with their row counts.
SELECT 'raw' AS table_schema, 'yellow_trips' AS table_name, 'TABLE' AS table_type, CAST(count(*) AS BIGINT) AS row_count FROM yellow_trips
UNION ALL SELECT 'raw', 'green_trips', 'TABLE', count(*) FROM green_trips
UNION ALL SELECT 'raw', 'fhv_trips', 'TABLE', count(*) FROM fhv_trips
UNION ALL SELECT 'raw', 'hvfhv_trips', 'TABLE', count(*) FROM hvfhv_trips
