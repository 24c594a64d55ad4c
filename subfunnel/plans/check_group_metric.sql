-- Per family: expiries positive and the renewal rate within 0 to 1.5.
WITH g AS (
    SELECT family, SUM(expiry_qty) AS e, SUM(renewal_qty) AS r FROM ($renewal_cohort_base) b GROUP BY family
),
v AS (SELECT coalesce(family, 'NULL') AS subject, e, CASE WHEN e <> 0 THEN CAST(r AS DOUBLE) / e END AS rate FROM g)
SELECT 'group_metric' AS check_name, subject, 'expiry_qty' AS metric, CAST(e AS DOUBLE) AS value,
       CASE WHEN e <= 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM v
UNION ALL
SELECT 'group_metric', subject, 'renewal_rate', rate,
       CASE WHEN rate IS NULL THEN 'WARN' WHEN rate < 0 OR rate > 1.5 THEN 'FAIL' ELSE 'PASS' END FROM v
