-- Fixed mix: actual cells densified over observed periods and every combination
-- seen in actuals or baseline, baseline attached by plain equality, all-zero rows dropped.
WITH actuals AS (SELECT * FROM ($period_actuals) a),
baseline AS (SELECT * FROM ($baseline_mix) b),
periods AS (SELECT DISTINCT grain, period, period_label FROM actuals),
combos AS (
    SELECT basis, family, region FROM actuals
    UNION
    SELECT basis, family, region FROM baseline
),
grid AS (
    SELECT p.grain, p.period, p.period_label, c.basis, c.family, c.region
    FROM periods p CROSS JOIN combos c
),
cells AS (
    SELECT g.grain, g.period, g.period_label, g.basis, g.family, g.region,
           coalesce(a.revenue, CASE WHEN a.grain IS NULL THEN 0 END) AS revenue,
           coalesce(a.product_months, CASE WHEN a.grain IS NULL THEN 0 END) AS product_months,
           coalesce(a.renewals, CASE WHEN a.grain IS NULL THEN 0 END) AS renewals,
           coalesce(a.expiries, CASE WHEN a.grain IS NULL THEN 0 END) AS expiries
    FROM grid g
    LEFT JOIN actuals a
      ON a.grain = g.grain AND a.period = g.period AND a.period_label = g.period_label
     AND a.basis IS NOT DISTINCT FROM g.basis AND a.family IS NOT DISTINCT FROM g.family
     AND a.region IS NOT DISTINCT FROM g.region
)
SELECT c.grain, c.period, c.period_label, c.basis, c.family, c.region,
       CAST(c.revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(c.product_months AS BIGINT) AS product_months,
       CAST(c.renewals AS BIGINT) AS renewals,
       CAST(c.expiries AS BIGINT) AS expiries,
       CAST(coalesce(b.baseline_revenue, 0) AS DECIMAL(28, 2)) AS baseline_revenue,
       CAST(coalesce(b.baseline_product_months, 0) AS BIGINT) AS baseline_product_months,
       CAST(coalesce(b.baseline_renewals, 0) AS BIGINT) AS baseline_renewals,
       CAST(coalesce(b.baseline_expiries, 0) AS BIGINT) AS baseline_expiries,
       '$lo to $hi' AS baseline_label
FROM cells c
LEFT JOIN baseline b ON b.basis = c.basis AND b.family = c.family AND b.region = c.region
WHERE coalesce(c.revenue, 0) <> 0 OR coalesce(c.product_months, 0) <> 0 OR coalesce(c.renewals, 0) <> 0
   OR coalesce(c.expiries, 0) <> 0 OR coalesce(b.baseline_revenue, 0) <> 0
   OR coalesce(b.baseline_product_months, 0) <> 0 OR coalesce(b.baseline_renewals, 0) <> 0
   OR coalesce(b.baseline_expiries, 0) <> 0
