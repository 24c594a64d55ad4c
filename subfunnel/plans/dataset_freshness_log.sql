-- The run-log rows of the bill-line feed after one freshness row is appended.
WITH s AS (SELECT MAX(paid_through_date) AS max_date, COUNT(*) AS row_count FROM subscriptions),
e AS (SELECT CAST(timezone('$zone', TIMESTAMPTZ '$now+00') AS DATE) - 1 AS expected_date),
added AS (
    SELECT 'subscriptions' AS dataset, s.max_date, e.expected_date, TIMESTAMP '$now' AS run_ts,
           CASE WHEN s.row_count = 0 OR s.max_date IS NULL OR s.max_date < e.expected_date THEN 'FAILED' ELSE 'SUCCESS' END AS status,
           s.row_count,
           CASE WHEN s.row_count = 0 THEN 'No rows found in dataset'
                WHEN s.max_date IS NULL OR s.max_date < e.expected_date THEN 'Max date is stale' END AS error
    FROM s, e
)
SELECT * FROM run_log WHERE dataset = 'subscriptions'
UNION ALL
SELECT * FROM added
