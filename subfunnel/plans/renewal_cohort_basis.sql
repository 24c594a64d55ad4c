-- Cohort base on the shared reporting key; missing amounts add 0.
SELECT paid_through_date AS bill_date, 'cohort basis' AS basis, family, region, customer_type, term_unit, term_qty,
       CAST(coalesce(SUM(expiry_qty), 0) AS BIGINT) AS expiry_qty,
       CAST(coalesce(SUM(renewal_qty), 0) AS BIGINT) AS renewal_qty,
       CAST(coalesce(SUM(ontime_renewal_qty), 0) AS BIGINT) AS ontime_renewal_qty,
       CAST(coalesce(SUM(renewal_month_qty), 0) AS BIGINT) AS renewal_month_qty,
       CAST(coalesce(SUM(renewal_revenue), 0) AS DECIMAL(28, 2)) AS renewal_revenue,
       CAST(coalesce(SUM(renewal_receipt), 0) AS DECIMAL(28, 2)) AS renewal_receipt,
       CAST(coalesce(SUM(ontime_renewal_receipt), 0) AS DECIMAL(28, 2)) AS ontime_renewal_receipt,
       CAST(coalesce(SUM(potential_receipt), 0) AS DECIMAL(28, 2)) AS potential_receipt,
       CAST(coalesce(SUM(renewal_list_price), 0) AS DECIMAL(28, 2)) AS renewal_list_price,
       CAST(coalesce(SUM(renewal_revenue_cc), 0) AS DECIMAL(28, 2)) AS renewal_revenue_cc
FROM ($renewal_cohort_base) base
GROUP BY 1, 3, 4, 5, 6, 7
