-- Purchase rows whose session-day has no session row.
WITH o AS (
    SELECT p.session_id, p.activity_date FROM purchases p
    WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = p.session_id AND s.activity_date = p.activity_date)
),
s AS (SELECT COUNT(*) AS n, COUNT(DISTINCT (session_id, activity_date)) AS k FROM o)
SELECT 'orphans' AS check_name, 'purchases->sessions' AS subject, 'orphan_rows' AS metric, CAST(n AS DOUBLE) AS value,
       CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM s
UNION ALL SELECT 'orphans', 'purchases->sessions', 'orphan_keys', CAST(k AS DOUBLE), 'INFO' FROM s
