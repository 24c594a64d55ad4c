-- Expiring lines by paid-through date with their eventual renewals.
SELECT paid_through_date,
       family,
       coalesce(prior_region, CASE WHEN prior_customer_type IN ('US Independent', 'Partner') THEN 'United States'
                                   ELSE 'Rest of World (RoW)' END) AS region,
       coalesce(prior_customer_type, CASE WHEN prior_region = 'United States' THEN 'US Independent'
                                          WHEN prior_region IS NOT NULL THEN 'International Independent' END) AS customer_type,
       CASE WHEN prior_term_unit = 'year' THEN 'Year' ELSE 'Month' END AS term_unit,
       CASE WHEN prior_term_unit = '6-month' THEN 6 WHEN prior_term_unit = 'quarter' THEN 3 ELSE prior_term_qty END AS term_qty,
       CAST(SUM(expiry_qty) AS BIGINT) AS expiry_qty,
       CAST(SUM(CASE WHEN renewal_purchase_kind = 'Renewal' THEN renewal_qty ELSE 0 END) AS BIGINT) AS renewal_qty,
       CAST(SUM(CASE WHEN renewal_purchase_kind = 'Renewal' AND on_time = TRUE THEN renewal_qty ELSE 0 END) AS BIGINT) AS ontime_renewal_qty,
       CAST(SUM(CASE WHEN renewal_purchase_kind = 'Renewal' THEN renewal_month_qty ELSE 0 END) AS BIGINT) AS renewal_month_qty,
       CAST(SUM(CASE WHEN renewal_purchase_kind = 'Renewal' THEN renewal_revenue ELSE 0 END) AS DECIMAL(28, 2)) AS renewal_revenue,
       CAST(SUM(CASE WHEN renewal_purchase_kind = 'Renewal' THEN renewal_receipt ELSE 0 END) AS DECIMAL(28, 2)) AS renewal_receipt,
       CAST(SUM(CASE WHEN renewal_purchase_kind = 'Renewal' AND on_time = TRUE THEN renewal_receipt ELSE 0 END) AS DECIMAL(28, 2)) AS ontime_renewal_receipt,
       CAST(SUM(expected_receipt) AS DECIMAL(28, 2)) AS potential_receipt,
       CAST(SUM(CASE WHEN renewal_purchase_kind = 'Renewal' THEN renewal_list_price ELSE 0 END) AS DECIMAL(28, 2)) AS renewal_list_price,
       CAST(SUM(CASE WHEN renewal_purchase_kind = 'Renewal' THEN renewal_revenue_cc ELSE 0 END) AS DECIMAL(28, 2)) AS renewal_revenue_cc
FROM subscriptions
WHERE paid_through_date BETWEEN DATE '$start' AND DATE '$as_of'
  AND prior_exclude_reason IS NULL
GROUP BY 1, 2, 3, 4, 5, 6
