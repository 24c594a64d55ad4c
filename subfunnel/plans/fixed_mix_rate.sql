-- Renewals over actual and over baseline expiries per grain, period and basis.
WITH mix AS (SELECT * FROM ($fixed_mix_report) m),
sums AS (
    SELECT grain, period, period_label, lower(basis) AS basis,
           CAST(SUM(renewals) AS BIGINT) AS renewals,
           CAST(SUM(expiries) AS BIGINT) AS expiries,
           CAST(SUM(baseline_expiries) AS BIGINT) AS baseline_expiries
    FROM mix
    GROUP BY grain, period, period_label, lower(basis)
)
SELECT *,
       CASE WHEN expiries <> 0 THEN CAST(renewals AS DOUBLE) / expiries END AS actual_rate,
       CASE WHEN baseline_expiries <> 0 THEN CAST(renewals AS DOUBLE) / baseline_expiries END AS baseline_rate
FROM sums
