-- Multi-row sessions of the purchase table without, or with several, purchase-session flags.
WITH g AS (
    SELECT session_id, COUNT(*) AS n, SUM(purchase_session) AS flags FROM ($session_purchases) p GROUP BY session_id
),
s AS (
    SELECT COUNT(*) FILTER (WHERE flags = 0) AS without, COUNT(*) FILTER (WHERE flags > 1) AS many, COUNT(*) AS groups
    FROM g WHERE n > 1
)
SELECT 'single_flag' AS check_name, 'session_purchases' AS subject, 'groups_without_flag' AS metric,
       CAST(without AS DOUBLE) AS value, CASE WHEN without > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM s
UNION ALL SELECT 'single_flag', 'session_purchases', 'groups_with_many_flags', CAST(many AS DOUBLE),
       CASE WHEN many > 0 THEN 'FAIL' ELSE 'PASS' END FROM s
UNION ALL SELECT 'single_flag', 'session_purchases', 'multi_row_groups', CAST(groups AS DOUBLE), 'INFO' FROM s
