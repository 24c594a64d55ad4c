-- Days whose revenue is below half or above one and a half times the mean day.
WITH perf AS ($site_performance_build),
per_day AS (
    SELECT activity_date, CAST(SUM(coalesce(revenue, 0)) AS DECIMAL(28, 2)) AS revenue
    FROM perf GROUP BY activity_date
),
scored AS (
    SELECT activity_date, revenue, AVG(CAST(revenue AS DOUBLE)) OVER () AS mean_revenue FROM per_day
)
SELECT activity_date, revenue, mean_revenue,
       CASE WHEN revenue < 0.5 * mean_revenue THEN 'low' ELSE 'high' END AS kind
FROM scored
WHERE mean_revenue <> 0 AND (revenue < 0.5 * mean_revenue OR revenue > 1.5 * mean_revenue)
