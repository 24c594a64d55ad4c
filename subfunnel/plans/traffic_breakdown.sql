-- Sessions, revenue, revenue share and distinct attributed codes per channel.
WITH perf AS ($site_performance_build),
per_channel AS (
    SELECT channel,
           CAST(SUM(session_cnt) AS BIGINT) AS session_cnt,
           CAST(SUM(coalesce(revenue, 0)) AS DECIMAL(28, 2)) AS revenue,
           COUNT(DISTINCT CASE WHEN winning_code <> 'Not attributed' THEN winning_code END) AS distinct_codes
    FROM perf
    GROUP BY channel
)
SELECT channel, session_cnt, revenue,
       CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS revenue_share,
       CAST(distinct_codes AS BIGINT) AS distinct_codes
FROM per_channel
