-- Renewal rate per period, weighted by the baseline period's expiries of each family and region.
WITH actuals AS (SELECT * FROM ($period_actuals) a),
baseline AS (SELECT * FROM ($baseline_mix) b WHERE baseline_expiries > 0),
cells AS (
    SELECT a.*, CASE WHEN a.expiries > 0 THEN b.baseline_expiries END AS weight
    FROM actuals a LEFT JOIN baseline b ON a.basis = b.basis AND a.family = b.family AND a.region = b.region
)
SELECT grain, period, period_label, basis,
       CAST(SUM(renewals) AS BIGINT) AS renewals, CAST(SUM(expiries) AS BIGINT) AS expiries,
       SUM(renewals) / nullif(SUM(expiries), 0) AS actual_rate,
       SUM(CASE WHEN weight > 0 THEN weight * coalesce(renewals, 0) / expiries END) / SUM(weight) AS mix_adjusted_rate,
       coalesce(SUM(weight), 0) / (SELECT SUM(baseline_expiries) FROM baseline b WHERE b.basis = cells.basis) AS weight_covered
FROM cells
GROUP BY grain, period, period_label, basis
