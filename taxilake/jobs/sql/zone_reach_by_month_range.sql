-- Distinct zones and routes of every range of months, counted from the trips themselves.
WITH months AS (
    SELECT strftime(m, '%Y-%m') AS month FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), served AS (
    SELECT DISTINCT strftime(tpep_pickup_datetime, '%Y-%m') AS month, PULocationID AS pu, DOLocationID AS dof FROM yellow_trips
)
SELECT a.month AS first_month, b.month AS last_month, count(DISTINCT pu) AS pickup_zones, count(DISTINCT dof) AS dropoff_zones,
       count(DISTINCT CASE WHEN pu IS NOT NULL AND dof IS NOT NULL THEN (pu, dof) END) AS routes
FROM months a JOIN months b ON a.month <= b.month LEFT JOIN served s ON s.month BETWEEN a.month AND b.month
GROUP BY ALL
