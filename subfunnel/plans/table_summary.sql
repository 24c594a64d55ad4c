-- One summary row of the purchases table.
SELECT COUNT(*) AS rows, MIN(activity_date) AS min_date, MAX(activity_date) AS max_date,
       CAST(SUM(units) AS BIGINT) AS total_units, CAST(SUM(revenue) AS DECIMAL(28, 2)) AS total_revenue,
       COUNT(DISTINCT code) AS distinct_codes, COUNT(DISTINCT session_id) AS distinct_sessions,
       COUNT(DISTINCT channel) AS distinct_channels
FROM purchases
