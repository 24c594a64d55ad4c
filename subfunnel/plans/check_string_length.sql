-- Longest text per column in characters.
WITH s AS (SELECT coalesce(MAX(length(page_paths)), 0) AS p, coalesce(MAX(length(impression_codes)), 0) AS i FROM sessions),
t AS (SELECT coalesce(MAX(length(prior_version)), 0) AS v FROM subscriptions)
SELECT 'string_length' AS check_name, 'sessions.page_paths' AS subject, 'max_length' AS metric, CAST(p AS DOUBLE) AS value,
       CASE WHEN p > 10000 THEN 'WARN' ELSE 'PASS' END AS status FROM s
UNION ALL SELECT 'string_length', 'sessions.impression_codes', 'max_length', CAST(i AS DOUBLE), CASE WHEN i > 500 THEN 'WARN' ELSE 'PASS' END FROM s
UNION ALL SELECT 'string_length', 'subscriptions.prior_version', 'max_length', CAST(v AS DOUBLE), CASE WHEN v > 500 THEN 'WARN' ELSE 'PASS' END FROM t
