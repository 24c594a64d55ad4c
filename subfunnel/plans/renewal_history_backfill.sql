-- Rows and sums of the renewal facts per month and basis, months without facts included.
WITH facts AS (SELECT date_trunc('month', bill_date)::DATE AS month, * FROM ($renewal_facts_stacked) f),
months AS (
    SELECT unnest(generate_series(date_trunc('month', DATE '$start'), date_trunc('month', DATE '$as_of'), INTERVAL 1 MONTH))::DATE AS month
),
cells AS (SELECT month, basis FROM months CROSS JOIN (VALUES ('cohort basis'), ('cash basis')) b (basis))
SELECT c.month, c.basis, count(f.basis) AS row_count,
       CAST(coalesce(SUM(expiry_qty), 0) AS BIGINT) AS expiry_qty,
       CAST(coalesce(SUM(potential_receipt), 0) AS DECIMAL(28, 2)) AS potential_receipt,
       CAST(coalesce(SUM(renewal_qty), 0) AS BIGINT) AS renewal_qty,
       CAST(coalesce(SUM(renewal_receipt), 0) AS DECIMAL(28, 2)) AS renewal_receipt
FROM cells c LEFT JOIN facts f ON f.month = c.month AND f.basis = c.basis
GROUP BY c.month, c.basis
