-- Paid-through dates outside the range, on its edges, in the future, or missing.
WITH s AS (
    SELECT COUNT(*) FILTER (WHERE paid_through_date < DATE '$start') AS below,
           COUNT(*) FILTER (WHERE paid_through_date > DATE '$as_of') AS above,
           COUNT(*) FILTER (WHERE paid_through_date = DATE '$start' OR paid_through_date = DATE '$as_of') AS edges,
           COUNT(*) FILTER (WHERE paid_through_date > DATE '$today') AS future,
           COUNT(*) FILTER (WHERE paid_through_date IS NULL) AS nulls
    FROM subscriptions
)
SELECT 'date_range' AS check_name, 'paid_through_date' AS subject, 'below_lo' AS metric, CAST(below AS DOUBLE) AS value,
       CASE WHEN below > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM s
UNION ALL SELECT 'date_range', 'paid_through_date', 'above_hi', CAST(above AS DOUBLE), CASE WHEN above > 0 THEN 'FAIL' ELSE 'PASS' END FROM s
UNION ALL SELECT 'date_range', 'paid_through_date', 'on_edges', CAST(edges AS DOUBLE), 'INFO' FROM s
UNION ALL SELECT 'date_range', 'paid_through_date', 'future', CAST(future AS DOUBLE), CASE WHEN future > 0 THEN 'WARN' ELSE 'PASS' END FROM s
UNION ALL SELECT 'date_range', 'paid_through_date', 'null_dates', CAST(nulls AS DOUBLE), 'INFO' FROM s
