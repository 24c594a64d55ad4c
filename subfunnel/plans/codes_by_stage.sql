-- Per funnel stage of the winning code: distinct attributed codes, sessions, purchase sessions, revenue, conversion.
WITH perf AS ($site_performance_build)
SELECT stage,
       CAST(COUNT(DISTINCT CASE WHEN winning_code <> 'Not attributed' THEN winning_code END) AS BIGINT) AS distinct_codes,
       CAST(SUM(session_cnt) AS BIGINT) AS session_cnt,
       CAST(SUM(purchase_sessions) AS BIGINT) AS purchase_sessions,
       CAST(SUM(coalesce(revenue, 0)) AS DECIMAL(28, 2)) AS revenue,
       CASE WHEN SUM(session_cnt) <> 0 THEN CAST(SUM(purchase_sessions) AS DOUBLE) / CAST(SUM(session_cnt) AS DOUBLE) END AS conversion
FROM perf
GROUP BY stage
