-- NULL rows per listed session column.
WITH s AS (
    SELECT COUNT(*) FILTER (WHERE session_id IS NULL) AS a, COUNT(*) FILTER (WHERE activity_date IS NULL) AS b,
           COUNT(*) FILTER (WHERE channel IS NULL) AS c, COUNT(*) FILTER (WHERE device IS NULL) AS d,
           COUNT(*) FILTER (WHERE region IS NULL) AS e
    FROM sessions
),
v AS (
    SELECT 'session_id' AS subject, a AS n FROM s UNION ALL SELECT 'activity_date', b FROM s
    UNION ALL SELECT 'channel', c FROM s UNION ALL SELECT 'device', d FROM s UNION ALL SELECT 'region', e FROM s
)
SELECT 'not_null' AS check_name, subject, 'null_rows' AS metric, CAST(n AS DOUBLE) AS value,
       CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM v
