-- The 20 attributed codes with most revenue; the share is of all attributed revenue.
WITH perf AS ($site_performance_build),
per_code AS (
    SELECT winning_code,
           CAST(SUM(coalesce(revenue, 0)) AS DECIMAL(28, 2)) AS revenue,
           CAST(SUM(session_cnt) AS BIGINT) AS session_cnt,
           CAST(SUM(purchase_sessions) AS BIGINT) AS purchase_sessions
    FROM perf
    WHERE winning_code <> 'Not attributed'
    GROUP BY winning_code
),
shaped AS (
    SELECT *,
           CASE WHEN purchase_sessions <> 0 THEN CAST(revenue AS DOUBLE) / purchase_sessions END AS revenue_per_purchase,
           CASE WHEN SUM(revenue) OVER () <> 0 THEN 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) END AS revenue_share,
           ROW_NUMBER() OVER (ORDER BY revenue DESC, winning_code) AS position
    FROM per_code
)
SELECT CAST(position AS INTEGER) AS position, winning_code, revenue, session_cnt, purchase_sessions,
       revenue_per_purchase, revenue_share
FROM shaped
WHERE position <= 20
