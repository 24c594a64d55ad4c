-- Source totals against the published site performance totals.
WITH perf AS (
    SELECT DISTINCT * EXCLUDE (code_group) FROM ($site_performance_build) p
),
eligible AS (
    SELECT DISTINCT * FROM sessions
    WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'
      AND sales_eligible = TRUE AND session_id IS NOT NULL AND exclude_reason IS NULL
),
bought AS ($session_purchases),
d AS (
    SELECT abs(coalesce((SELECT SUM(session_cnt) FROM eligible), 0) - coalesce((SELECT SUM(session_cnt) FROM perf), 0)) AS sc,
           abs(coalesce((SELECT SUM(revenue) FROM bought), 0) - coalesce((SELECT SUM(revenue) FROM perf), 0)) AS rv,
           abs(coalesce((SELECT SUM(purchase_session) FROM bought), 0) - coalesce((SELECT SUM(purchase_sessions) FROM perf), 0)) AS ps
)
SELECT 'reconcile' AS check_name, 'site_performance' AS subject, 'session_cnt_diff' AS metric, CAST(sc AS DOUBLE) AS value,
       CASE WHEN sc > 100 THEN 'FAIL' ELSE 'PASS' END AS status FROM d
UNION ALL SELECT 'reconcile', 'site_performance', 'revenue_diff', CAST(rv AS DOUBLE), CASE WHEN rv > 1000 THEN 'FAIL' ELSE 'PASS' END FROM d
UNION ALL SELECT 'reconcile', 'site_performance', 'purchase_sessions_diff', CAST(ps AS DOUBLE), CASE WHEN ps > 0 THEN 'FAIL' ELSE 'PASS' END FROM d
