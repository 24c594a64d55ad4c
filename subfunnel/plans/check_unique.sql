-- Duplicate key groups and surplus rows of the bill lines.
WITH g AS (SELECT prior_bill_id, prior_line_number, COUNT(*) AS n FROM subscriptions GROUP BY ALL),
s AS (SELECT COUNT(*) FILTER (WHERE n > 1) AS groups, coalesce(SUM(n) - COUNT(*), 0) AS surplus FROM g)
SELECT 'unique' AS check_name, 'prior_bill_id,prior_line_number' AS subject, 'duplicate_groups' AS metric,
       CAST(groups AS DOUBLE) AS value, CASE WHEN groups > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM s
UNION ALL
SELECT 'unique', 'prior_bill_id,prior_line_number', 'surplus_rows', CAST(surplus AS DOUBLE),
       CASE WHEN surplus > 0 THEN 'FAIL' ELSE 'PASS' END FROM s
