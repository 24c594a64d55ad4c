-- Rate and mix effects of each family and region on the change in renewal rate between two periods.
WITH facts AS (SELECT * FROM ($renewal_cohort_basis) f),
p AS (
    SELECT family, region, SUM(expiry_qty) AS e, coalesce(SUM(renewal_qty), 0) AS r FROM facts
    WHERE bill_date BETWEEN DATE '$prior_lo' AND DATE '$prior_hi' GROUP BY 1, 2 HAVING SUM(expiry_qty) > 0
),
c AS (
    SELECT family, region, SUM(expiry_qty) AS e, coalesce(SUM(renewal_qty), 0) AS r FROM facts
    WHERE bill_date BETWEEN DATE '$lo' AND DATE '$hi' GROUP BY 1, 2 HAVING SUM(expiry_qty) > 0
),
both_periods AS (
    SELECT family, region, SUM(pe) AS pe, SUM(pr) AS pr, SUM(ce) AS ce, SUM(cr) AS cr FROM (
        SELECT family, region, e AS pe, r AS pr, 0 AS ce, 0 AS cr FROM p
        UNION ALL SELECT family, region, 0, 0, e, r FROM c) u
    GROUP BY 1, 2
),
rates AS (
    SELECT *, CASE WHEN pe > 0 THEN pr / pe ELSE cr / ce END AS prior_rate, CASE WHEN ce > 0 THEN cr / ce ELSE pr / pe END AS rate,
           pe / nullif(SUM(pe) OVER (), 0) AS prior_share, ce / nullif(SUM(ce) OVER (), 0) AS share,
           (SUM(pr) OVER () / nullif(SUM(pe) OVER (), 0) + SUM(cr) OVER () / nullif(SUM(ce) OVER (), 0)) / 2 AS overall
    FROM both_periods
)
SELECT family, region, CAST(pe AS BIGINT) AS prior_expiries, CAST(pr AS BIGINT) AS prior_renewals,
       CAST(ce AS BIGINT) AS expiries, CAST(cr AS BIGINT) AS renewals,
       (rate - prior_rate) * (share + prior_share) / 2 AS rate_effect,
       (share - prior_share) * ((rate + prior_rate) / 2 - overall) AS mix_effect
FROM rates
