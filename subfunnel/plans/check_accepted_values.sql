-- Devices outside the allowed set, in total and per value.
WITH bad AS (
    SELECT device, COUNT(*) AS n FROM sessions
    WHERE device IS NOT NULL AND device NOT IN ('desktop', 'mobile', 'tablet')
    GROUP BY device
)
SELECT 'accepted_values' AS check_name, 'device' AS subject, 'violations' AS metric,
       CAST(coalesce(SUM(n), 0) AS DOUBLE) AS value,
       CASE WHEN coalesce(SUM(n), 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM bad
UNION ALL
SELECT 'accepted_values', 'device', 'value=' || device, CAST(n AS DOUBLE), 'INFO' FROM bad
