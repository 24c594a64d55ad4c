-- Expiring lines by billing due date on the cash basis.
SELECT billing_due_date,
       family,
       coalesce(prior_region, CASE WHEN prior_customer_type IN ('US Independent', 'Partner') THEN 'United States'
                                   ELSE 'Rest of World (RoW)' END) AS region,
       coalesce(prior_customer_type, CASE WHEN prior_region = 'United States' THEN 'US Independent'
                                          WHEN prior_region IS NOT NULL THEN 'International Independent' END) AS customer_type,
       CASE WHEN prior_term_unit = 'year' THEN 'Year' ELSE 'Month' END AS term_unit,
       CASE WHEN prior_term_unit = '6-month' THEN 6 WHEN prior_term_unit = 'quarter' THEN 3 ELSE prior_term_qty END AS term_qty,
       CAST(SUM(CASE WHEN bill_type = 'Trial Conversion' THEN original_expiry_qty
                     WHEN prior_line = 'Websites and Marketing' AND prior_payable = FALSE THEN 0
                     ELSE expiry_qty END) AS BIGINT) AS expiry_qty,
       CAST(SUM(expected_receipt) AS DECIMAL(28, 2)) AS potential_receipt
FROM subscriptions
WHERE billing_due_date BETWEEN DATE '$start' AND DATE '$as_of'
  AND prior_exclude_reason IS NULL
GROUP BY 1, 2, 3, 4, 5, 6
