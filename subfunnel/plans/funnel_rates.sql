-- Page-advance, new-revenue and purchase sessions as shares of all sessions.
WITH perf AS ($site_performance_build),
sums AS (
    SELECT CAST(coalesce(SUM(session_cnt), 0) AS BIGINT) AS session_cnt,
           CAST(coalesce(SUM(advance_sessions), 0) AS BIGINT) AS advance_sessions,
           CAST(coalesce(SUM(new_revenue_sessions), 0) AS BIGINT) AS new_revenue_sessions,
           CAST(coalesce(SUM(purchase_sessions), 0) AS BIGINT) AS purchase_sessions
    FROM perf
)
SELECT session_cnt, advance_sessions, new_revenue_sessions, purchase_sessions,
       CASE WHEN session_cnt <> 0 THEN CAST(advance_sessions AS DOUBLE) / session_cnt END AS advance_rate,
       CASE WHEN session_cnt <> 0 THEN CAST(new_revenue_sessions AS DOUBLE) / session_cnt END AS new_revenue_rate,
       CASE WHEN session_cnt <> 0 THEN CAST(purchase_sessions AS DOUBLE) / session_cnt END AS purchase_rate
FROM sums
