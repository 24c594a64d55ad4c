-- Baseline totals over the fixed period per basis, family and region.
SELECT basis, family, region,
       CAST(coalesce(SUM(renewal_revenue), 0) AS DECIMAL(28, 2)) AS baseline_revenue,
       CAST(coalesce(SUM(renewal_month_qty), 0) AS BIGINT) AS baseline_product_months,
       CAST(coalesce(SUM(renewal_qty), 0) AS BIGINT) AS baseline_renewals,
       CAST(coalesce(SUM(expiry_qty), 0) AS BIGINT) AS baseline_expiries
FROM ($renewal_facts_stacked) facts
WHERE bill_date BETWEEN DATE '$lo' AND DATE '$hi'
GROUP BY basis, family, region
