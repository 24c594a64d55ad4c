-- Session-days with several distinct bills, and the largest number of bills on one.
WITH p AS (
    SELECT session_id, activity_date, COUNT(DISTINCT bill_id) AS children
    FROM purchases WHERE session_id IS NOT NULL AND activity_date IS NOT NULL
    GROUP BY ALL
),
s AS (SELECT COUNT(*) FILTER (WHERE children > 1) AS many, coalesce(MAX(children), 0) AS mx FROM p)
SELECT 'fanout' AS check_name, 'session_id,activity_date' AS subject, 'parents_with_many' AS metric,
       CAST(many AS DOUBLE) AS value, 'INFO' AS status FROM s
UNION ALL
SELECT 'fanout', 'session_id,activity_date', 'max_children', CAST(mx AS DOUBLE),
       CASE WHEN mx > 10 THEN 'WARN' ELSE 'PASS' END FROM s
