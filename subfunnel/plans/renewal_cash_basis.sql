-- Cash basis: expiries and renewals matched by plain equality (NULL keys never
-- match), keys taken from the expiry side first, then regrouped.
WITH e AS (SELECT * FROM ($renewal_cash_expiry_base) x),
r AS (SELECT * FROM ($renewal_receipt_base) y),
aligned AS (
    SELECT coalesce(e.billing_due_date, r.renewal_date) AS bill_date,
           coalesce(e.family, r.family) AS family,
           coalesce(e.region, r.region) AS region,
           coalesce(e.customer_type, r.customer_type) AS customer_type,
           coalesce(e.term_unit, r.term_unit) AS term_unit,
           coalesce(e.term_qty, r.term_qty) AS term_qty,
           e.expiry_qty, e.potential_receipt, r.renewal_qty, r.renewal_month_qty, r.renewal_revenue,
           r.renewal_receipt, r.renewal_list_price, r.renewal_revenue_cc
    FROM e FULL OUTER JOIN r
      ON e.billing_due_date = r.renewal_date AND e.family = r.family AND e.region = r.region
     AND e.customer_type = r.customer_type AND e.term_unit = r.term_unit AND e.term_qty = r.term_qty
)
SELECT bill_date, 'cash basis' AS basis, family, region, customer_type, term_unit, term_qty,
       CAST(SUM(expiry_qty) AS BIGINT) AS expiry_qty,
       CAST(SUM(potential_receipt) AS DECIMAL(28, 2)) AS potential_receipt,
       CAST(SUM(renewal_qty) AS BIGINT) AS renewal_qty,
       CAST(0 AS BIGINT) AS ontime_renewal_qty,
       CAST(SUM(renewal_month_qty) AS BIGINT) AS renewal_month_qty,
       CAST(SUM(renewal_revenue) AS DECIMAL(28, 2)) AS renewal_revenue,
       CAST(SUM(renewal_receipt) AS DECIMAL(28, 2)) AS renewal_receipt,
       CAST(0 AS DECIMAL(28, 2)) AS ontime_renewal_receipt,
       CAST(SUM(renewal_list_price) AS DECIMAL(28, 2)) AS renewal_list_price,
       CAST(SUM(renewal_revenue_cc) AS DECIMAL(28, 2)) AS renewal_revenue_cc
FROM aligned
GROUP BY bill_date, family, region, customer_type, term_unit, term_qty
