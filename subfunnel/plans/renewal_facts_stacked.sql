-- Cohort and cash basis rows stacked on one column list.
SELECT bill_date, basis, family, region, customer_type, term_unit, term_qty, expiry_qty, renewal_qty,
       ontime_renewal_qty, renewal_month_qty, renewal_revenue, renewal_receipt, ontime_renewal_receipt,
       potential_receipt, renewal_list_price, renewal_revenue_cc
FROM ($renewal_cohort_basis) cohort
UNION ALL
SELECT bill_date, basis, family, region, customer_type, term_unit, term_qty, expiry_qty, renewal_qty,
       ontime_renewal_qty, renewal_month_qty, renewal_revenue, renewal_receipt, ontime_renewal_receipt,
       potential_receipt, renewal_list_price, renewal_revenue_cc
FROM ($renewal_cash_basis) cash
