-- Negative units and revenue on purchases.
WITH s AS (SELECT COUNT(*) FILTER (WHERE units < 0) AS u, COUNT(*) FILTER (WHERE revenue < 0) AS r FROM purchases)
SELECT 'value_range' AS check_name, 'units' AS subject, 'below_lo' AS metric, CAST(u AS DOUBLE) AS value,
       CASE WHEN u > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM s
UNION ALL SELECT 'value_range', 'revenue', 'below_lo', CAST(r AS DOUBLE), CASE WHEN r > 0 THEN 'FAIL' ELSE 'PASS' END FROM s
