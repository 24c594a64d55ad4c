-- Expected renewals and receipts of coming expiries, at the past rates of their family and term.
WITH base AS (SELECT * FROM ($renewal_cohort_base) b),
past AS (
    SELECT family, term_unit, SUM(expiry_qty) AS e, SUM(renewal_qty) AS r, SUM(potential_receipt) AS p, SUM(renewal_receipt) AS c
    FROM base WHERE paid_through_date BETWEEN DATE '$past_start' AND DATE '$past_end' GROUP BY 1, 2
),
everything AS (SELECT SUM(e) AS e, SUM(r) AS r, SUM(p) AS p, SUM(c) AS c FROM past),
coming AS (
    SELECT date_trunc('month', paid_through_date)::DATE AS month, family, term_unit,
           CAST(coalesce(SUM(expiry_qty), 0) AS BIGINT) AS expiry_qty,
           CAST(coalesce(SUM(potential_receipt), 0) AS DECIMAL(28, 2)) AS potential_receipt
    FROM base WHERE paid_through_date > DATE '$today' AND paid_through_date <= DATE '$until' GROUP BY 1, 2, 3
),
rated AS (
    SELECT c.*,
           CASE WHEN p.e > 0 THEN CAST(p.r AS DOUBLE) / p.e WHEN a.e > 0 THEN CAST(a.r AS DOUBLE) / a.e END AS renewal_rate,
           CASE WHEN p.p > 0 THEN CAST(p.c AS DOUBLE) / CAST(p.p AS DOUBLE)
                WHEN a.p > 0 THEN CAST(a.c AS DOUBLE) / CAST(a.p AS DOUBLE) END AS receipt_retention
    FROM coming c CROSS JOIN everything a
    LEFT JOIN past p ON p.family IS NOT DISTINCT FROM c.family AND p.term_unit IS NOT DISTINCT FROM c.term_unit
)
SELECT *, expiry_qty * renewal_rate AS expected_renewals, CAST(potential_receipt AS DOUBLE) * receipt_retention AS expected_receipt
FROM rated
