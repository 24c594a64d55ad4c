-- Daily sessions, purchase sessions, revenue and their ratios.
WITH perf AS ($site_performance_build),
per_day AS (
    SELECT activity_date,
           CAST(coalesce(SUM(session_cnt), 0) AS BIGINT) AS session_cnt,
           CAST(coalesce(SUM(purchase_sessions), 0) AS BIGINT) AS purchase_sessions,
           CAST(SUM(coalesce(revenue, 0)) AS DECIMAL(28, 2)) AS revenue
    FROM perf
    GROUP BY activity_date
)
SELECT activity_date, session_cnt, purchase_sessions, revenue,
       CASE WHEN session_cnt <> 0 THEN CAST(purchase_sessions AS DOUBLE) / session_cnt END AS conversion,
       CASE WHEN session_cnt <> 0 THEN CAST(revenue AS DOUBLE) / session_cnt END AS revenue_per_session
FROM per_day
