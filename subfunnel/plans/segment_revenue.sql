-- Renewal revenue, renewals and mean price by migration status of the customer.
WITH rows AS (
    SELECT s.*, CASE WHEN s.renewal_customer_id IN (SELECT customer_id FROM migrations)
                          AND s.prior_customer_id <> $excluded_customer THEN 'Migrated Customer' ELSE 'Other' END AS segment
    FROM subscriptions s
    WHERE renewal_date BETWEEN DATE '$start' AND DATE '$as_of'
      AND renewal_exclude_reason IS NULL AND renewal_revenue IS NOT NULL AND renewal_revenue <> 0
)
SELECT segment, CAST(SUM(renewal_revenue) AS DECIMAL(28, 2)) AS revenue, CAST(SUM(renewal_qty) AS BIGINT) AS renewals,
       AVG(CASE WHEN renewal_qty <> 0 THEN CAST(renewal_revenue AS DOUBLE) / renewal_qty END) AS mean_price
FROM rows GROUP BY segment
