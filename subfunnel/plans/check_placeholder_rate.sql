-- Share of sessions whose customer state is the placeholder or missing.
WITH s AS (
    SELECT CASE WHEN COUNT(*) <> 0 THEN 100.0 * COUNT(*) FILTER (WHERE customer_state = 'Unknown' OR customer_state IS NULL) / COUNT(*) END AS pct
    FROM sessions
)
SELECT 'placeholder_rate' AS check_name, 'customer_state' AS subject, 'pct' AS metric, CAST(pct AS DOUBLE) AS value,
       CASE WHEN pct IS NULL THEN 'INFO' WHEN pct > 50 THEN 'WARN' ELSE 'PASS' END AS status
FROM s
