-- Null-safe cash basis: both bases stacked and summed per key, NULL keys merging.
WITH stacked AS (
    SELECT billing_due_date AS bill_date, family, region, customer_type, term_unit, term_qty,
           expiry_qty, potential_receipt, NULL::BIGINT AS renewal_qty, NULL::BIGINT AS renewal_month_qty,
           NULL::DECIMAL(28, 2) AS renewal_revenue, NULL::DECIMAL(28, 2) AS renewal_receipt,
           NULL::DECIMAL(28, 2) AS renewal_list_price, NULL::DECIMAL(28, 2) AS renewal_revenue_cc
    FROM ($renewal_cash_expiry_base) e
    UNION ALL
    SELECT renewal_date, family, region, customer_type, term_unit, term_qty,
           NULL, NULL, renewal_qty, renewal_month_qty, renewal_revenue, renewal_receipt,
           renewal_list_price, renewal_revenue_cc
    FROM ($renewal_receipt_base) r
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
FROM stacked
GROUP BY bill_date, family, region, customer_type, term_unit, term_qty
