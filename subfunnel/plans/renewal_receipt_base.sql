-- Renewal bills with revenue by renewal date, with renewal-side dimensions; bills of another purchase kind add 0.
WITH rows AS (
    SELECT *, renewal_purchase_kind = 'Renewal' AS renewed,
           CASE WHEN renewal_customer_type = 'Not Evaluated' THEN NULL ELSE renewal_customer_type END AS ctype
    FROM subscriptions
    WHERE renewal_date BETWEEN DATE '$start' AND DATE '$as_of'
      AND renewal_exclude_reason IS NULL
      AND renewal_revenue IS NOT NULL AND renewal_revenue <> 0
)
SELECT renewal_date,
       family,
       coalesce(renewal_region, CASE WHEN ctype IN ('US Independent', 'Partner') THEN 'United States'
                                     ELSE 'Rest of World (RoW)' END) AS region,
       coalesce(ctype, CASE WHEN renewal_region = 'United States' THEN 'US Independent'
                            WHEN renewal_region IS NOT NULL THEN 'International Independent' END) AS customer_type,
       CASE WHEN renewal_term_unit = 'year' THEN 'Year' ELSE 'Month' END AS term_unit,
       CASE WHEN renewal_term_unit = '6-month' THEN 6 WHEN renewal_term_unit = 'quarter' THEN 3 ELSE renewal_term_qty END AS term_qty,
       CAST(SUM(CASE WHEN renewed THEN coalesce(renewal_qty, 0) ELSE 0 END) AS BIGINT) AS renewal_qty,
       CAST(SUM(CASE WHEN renewed THEN coalesce(renewal_month_qty, 0) ELSE 0 END) AS BIGINT) AS renewal_month_qty,
       CAST(SUM(CASE WHEN renewed THEN coalesce(renewal_revenue, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS renewal_revenue,
       CAST(SUM(CASE WHEN renewed THEN coalesce(renewal_receipt, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS renewal_receipt,
       CAST(SUM(CASE WHEN renewed THEN coalesce(renewal_list_price, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS renewal_list_price,
       CAST(SUM(CASE WHEN renewed THEN coalesce(renewal_revenue_cc, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS renewal_revenue_cc
FROM rows
GROUP BY 1, 2, 3, 4, 5, 6
