-- Row counts of the renewal job's steps and the change from the step before.
WITH clean AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY prior_bill_id, prior_line_number) AS pick FROM subscriptions
    ) WHERE pick = 1 AND paid_through_date IS NOT NULL
),
base AS ($renewal_cohort_base),
steps AS (
    SELECT 1 AS step, 'raw' AS step_name, (SELECT COUNT(*) FROM subscriptions) AS rows
    UNION ALL SELECT 2, 'clean', (SELECT COUNT(*) FROM clean)
    UNION ALL SELECT 3, 'cohort_base', (SELECT COUNT(*) FROM base)
    UNION ALL SELECT 4, 'cohort_basis', (SELECT COUNT(*) FROM (SELECT DISTINCT paid_through_date, family, region, customer_type, term_unit, term_qty FROM base))
)
SELECT CAST(step AS INTEGER) AS step, step_name, CAST(rows AS BIGINT) AS rows,
       CAST(rows - LAG(rows) OVER (ORDER BY step) AS BIGINT) AS change,
       CASE WHEN LAG(rows) OVER (ORDER BY step) <> 0
            THEN 100.0 * (rows - LAG(rows) OVER (ORDER BY step)) / LAG(rows) OVER (ORDER BY step) END AS pct_change
FROM steps
