-- Win-back rows that join back only to source lines the job must exclude.
WITH out AS ($winback_flags),
src AS (
    SELECT resource_id, family, prior_customer_id AS customer_id, cancel_date,
           MAX(CASE WHEN prior_exclude_reason IS NOT NULL OR NOT coalesce(prior_primary, FALSE)
                         OR lower(prior_group) = 'domains' THEN 1 ELSE 0 END) AS has_bad,
           MAX(CASE WHEN prior_exclude_reason IS NULL AND prior_primary = TRUE
                         AND lower(prior_group) <> 'domains' THEN 1 ELSE 0 END) AS has_clean
    FROM subscriptions GROUP BY ALL
),
s AS (
    SELECT COUNT(*) FILTER (WHERE has_bad = 1 AND has_clean = 0) AS leaked
    FROM out JOIN src USING (resource_id, family, customer_id, cancel_date)
)
SELECT 'filter_leak' AS check_name, 'winback_flags' AS subject, 'leaked_rows' AS metric, CAST(leaked AS DOUBLE) AS value,
       CASE WHEN leaked > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM s
