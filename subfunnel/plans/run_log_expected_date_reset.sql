-- The run log with one data set's expected date set to yesterday.
SELECT dataset, max_date,
       CASE WHEN dataset = 'renewal_facts' THEN DATE '$today' - 1 ELSE expected_date END AS expected_date,
       run_ts, status, row_count, error
FROM run_log
