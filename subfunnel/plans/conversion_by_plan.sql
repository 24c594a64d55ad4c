-- Conversion, units and revenue per channel, plan and payment class.
WITH perf AS ($site_performance_build)
SELECT channel, plan_type, payment_class,
       CAST(coalesce(SUM(session_cnt), 0) AS BIGINT) AS session_cnt,
       CAST(coalesce(SUM(purchase_sessions), 0) AS BIGINT) AS purchase_sessions,
       CAST(coalesce(SUM(units), 0) AS BIGINT) AS units,
       CAST(SUM(coalesce(revenue, 0)) AS DECIMAL(28, 2)) AS revenue,
       CASE WHEN coalesce(SUM(session_cnt), 0) <> 0
            THEN CAST(coalesce(SUM(purchase_sessions), 0) AS DOUBLE) / SUM(session_cnt) END AS conversion
FROM perf
GROUP BY channel, plan_type, payment_class
