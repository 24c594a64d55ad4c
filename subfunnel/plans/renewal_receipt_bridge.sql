-- Expected against received amounts of expiring lines by month and family.
WITH lines AS (
    SELECT date_trunc('month', paid_through_date)::DATE AS month, family,
           coalesce(expected_receipt, 0) AS e,
           coalesce(renewal_purchase_kind = 'Renewal', FALSE) AS renewed,
           CASE WHEN renewal_purchase_kind = 'Renewal' THEN coalesce(renewal_receipt, 0) ELSE 0 END AS r
    FROM subscriptions
    WHERE paid_through_date BETWEEN DATE '$start' AND DATE '$as_of' AND prior_exclude_reason IS NULL
),
sums AS (
    SELECT month, family,
           CAST(SUM(e) AS DECIMAL(28, 2)) AS expected,
           CAST(SUM(CASE WHEN renewed THEN 0 ELSE e END) AS DECIMAL(28, 2)) AS lost,
           CAST(SUM(CASE WHEN renewed THEN greatest(e - r, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS lowered,
           CAST(SUM(CASE WHEN renewed THEN greatest(r - e, 0) ELSE 0 END) AS DECIMAL(28, 2)) AS raised,
           CAST(SUM(r) AS DECIMAL(28, 2)) AS received
    FROM lines GROUP BY 1, 2
)
SELECT *, CASE WHEN expected <> 0 THEN CAST(expected - lost - lowered AS DOUBLE) / CAST(expected AS DOUBLE) END AS gross_retention,
       CASE WHEN expected <> 0 THEN CAST(received AS DOUBLE) / CAST(expected AS DOUBLE) END AS net_retention
FROM sums
