-- Latest runs of each logged data set: failures and the logged date's lag.
WITH names AS (
    SELECT * FROM (VALUES ('winback'), ('site_performance'), ('renewal_facts'), ('renewal_summary'), ('renewal_fixed_mix')) t(dataset)
),
runs AS (SELECT DISTINCT * FROM run_log WHERE dataset IN (SELECT dataset FROM names)),
latest AS (
    SELECT r.* FROM runs r
    WHERE r.run_ts = (SELECT MAX(run_ts) FROM runs x WHERE x.dataset = r.dataset)
),
per AS (
    SELECT dataset, COUNT(*) FILTER (WHERE status <> 'SUCCESS') AS failed,
           CASE WHEN COUNT(*) FILTER (WHERE expected_date IS NULL OR max_date IS NULL) > 0 THEN NULL
                ELSE MAX(expected_date - max_date) END AS lag
    FROM latest GROUP BY dataset
)
SELECT 'run_log' AS check_name, dataset AS subject, 'latest_failed' AS metric, CAST(failed AS DOUBLE) AS value,
       CASE WHEN failed > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM per
UNION ALL
SELECT 'run_log', dataset, 'lag_days', CAST(lag AS DOUBLE),
       CASE WHEN lag IS NULL THEN 'INFO' WHEN lag > 0 THEN 'WARN' ELSE 'PASS' END FROM per
UNION ALL
SELECT 'run_log', n.dataset, 'runs', 0.0, 'FAIL' FROM names n WHERE n.dataset NOT IN (SELECT dataset FROM per)
