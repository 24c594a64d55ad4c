-- Row count, distinct keys and date span (days since 1970-01-01) of the bill lines.
WITH s AS (
    SELECT COUNT(*) AS n,
           COUNT(DISTINCT (prior_bill_id, prior_line_number)) AS k,
           MIN(paid_through_date) - DATE '1970-01-01' AS lo,
           MAX(paid_through_date) - DATE '1970-01-01' AS hi
    FROM subscriptions
)
SELECT 'row_count' AS check_name, 'subscriptions' AS subject, 'rows' AS metric, CAST(n AS DOUBLE) AS value,
       CASE WHEN n < 1 THEN 'FAIL' ELSE 'PASS' END AS status FROM s
UNION ALL SELECT 'row_count', 'subscriptions', 'distinct_keys', CAST(k AS DOUBLE), 'INFO' FROM s
UNION ALL SELECT 'row_count', 'subscriptions', 'min_date', CAST(lo AS DOUBLE), 'INFO' FROM s
UNION ALL SELECT 'row_count', 'subscriptions', 'max_date', CAST(hi AS DOUBLE), 'INFO' FROM s
