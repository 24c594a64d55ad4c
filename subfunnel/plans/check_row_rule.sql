-- Bill lines breaking a cross-column rule; an unknown condition is no break.
WITH s AS (
    SELECT COUNT(*) FILTER (WHERE NOT (renewal_qty <= expiry_qty)) AS a,
           COUNT(*) FILTER (WHERE NOT (NOT (on_time = TRUE) OR renewal_date IS NOT NULL)) AS b,
           COUNT(*) FILTER (WHERE NOT (cancel_date IS NULL OR renewal_bill_id IS NULL)) AS c
    FROM subscriptions
)
SELECT 'row_rule' AS check_name, 'renewal_within_expiry' AS subject, 'violations' AS metric, CAST(a AS DOUBLE) AS value,
       CASE WHEN a > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM s
UNION ALL SELECT 'row_rule', 'ontime_is_renewed', 'violations', CAST(b AS DOUBLE), CASE WHEN b > 0 THEN 'FAIL' ELSE 'PASS' END FROM s
UNION ALL SELECT 'row_rule', 'cancel_not_renewed', 'violations', CAST(c AS DOUBLE), CASE WHEN c > 0 THEN 'FAIL' ELSE 'PASS' END FROM s
