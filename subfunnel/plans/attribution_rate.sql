-- Sessions attributed against not attributed, with each status's share.
WITH perf AS ($site_performance_build),
statuses AS (SELECT 'attributed' AS status UNION ALL SELECT 'not attributed'),
per_status AS (
    SELECT CASE WHEN winning_code <> 'Not attributed' THEN 'attributed' ELSE 'not attributed' END AS status,
           SUM(session_cnt) AS session_cnt
    FROM perf
    GROUP BY 1
),
filled AS (
    SELECT s.status, CAST(coalesce(p.session_cnt, 0) AS BIGINT) AS session_cnt
    FROM statuses s LEFT JOIN per_status p ON p.status = s.status
)
SELECT status, session_cnt,
       CASE WHEN SUM(session_cnt) OVER () <> 0 THEN 100.0 * session_cnt / SUM(session_cnt) OVER () END AS share
FROM filled
