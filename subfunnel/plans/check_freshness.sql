-- Days from the latest paid-through date to the run date.
WITH s AS (SELECT COUNT(*) AS n, DATE '$as_of' - MAX(paid_through_date) AS lag FROM subscriptions)
SELECT 'freshness' AS check_name, 'subscriptions' AS subject, 'lag_days' AS metric, CAST(lag AS DOUBLE) AS value,
       CASE WHEN n = 0 OR lag IS NULL THEN 'FAIL' WHEN lag > 2 THEN 'WARN' ELSE 'PASS' END AS status
FROM s
