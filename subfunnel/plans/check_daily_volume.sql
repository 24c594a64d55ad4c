-- Sessions per day over every date of the range, against the mean day.
WITH days AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(TIMESTAMP '$lo', TIMESTAMP '$hi', INTERVAL 1 DAY) g(d)
),
per_day AS (
    SELECT activity_date AS d, COUNT(*) AS n FROM sessions
    WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi' GROUP BY 1
),
filled AS (SELECT coalesce(p.n, 0) AS n FROM days LEFT JOIN per_day p USING (d)),
s AS (SELECT COUNT(*) FILTER (WHERE n = 0) AS missing, MAX(n) AS mx, AVG(n) AS mean FROM filled),
v AS (SELECT *, CASE WHEN mean <> 0 THEN mx / mean END AS ratio FROM s)
SELECT 'daily_volume' AS check_name, 'sessions' AS subject, 'missing_days' AS metric, CAST(missing AS DOUBLE) AS value,
       CASE WHEN missing > 0 THEN 'WARN' ELSE 'PASS' END AS status FROM v
UNION ALL SELECT 'daily_volume', 'sessions', 'max_day_rows', CAST(mx AS DOUBLE), 'INFO' FROM v
UNION ALL SELECT 'daily_volume', 'sessions', 'mean_day_rows', CAST(mean AS DOUBLE), 'INFO' FROM v
UNION ALL SELECT 'daily_volume', 'sessions', 'max_to_mean', CAST(ratio AS DOUBLE), CASE WHEN ratio > 10 THEN 'WARN' ELSE 'PASS' END FROM v
