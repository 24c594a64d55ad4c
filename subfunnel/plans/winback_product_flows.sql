-- Product lines left and bought by returning customers; a purchase is credited to its latest matching cancellation.
WITH eligible AS (
    SELECT * FROM subscriptions
    WHERE prior_exclude_reason IS NULL AND prior_primary = TRUE AND lower(prior_group) <> 'domains'
),
bought AS (
    SELECT DISTINCT prior_bill_id, prior_line_number, prior_customer_id, family, purchase_date, prior_line, prior_revenue
    FROM eligible
    WHERE prior_purchase_kind = 'New Purchase' AND sequence_number = 1
      AND purchase_date BETWEEN DATE '$start' AND DATE '$as_of' - 1
),
credited AS (
    SELECT b.*, c.prior_line AS left_line
    FROM bought b JOIN eligible c
      ON c.prior_customer_id = b.prior_customer_id AND c.family = b.family
     AND c.cancel_date BETWEEN DATE '$start' AND DATE '$as_of' - 60
     AND b.purchase_date BETWEEN c.cancel_date + 30 AND c.cancel_date + 60
    QUALIFY row_number() OVER (PARTITION BY b.prior_bill_id, b.prior_line_number
                               ORDER BY c.cancel_date DESC, c.prior_line NULLS LAST) = 1
)
SELECT family, left_line, prior_line AS bought_line, count(*) AS returns,
       CAST(coalesce(SUM(prior_revenue), 0) AS DECIMAL(28, 2)) AS revenue,
       count(*) / SUM(count(*)) OVER (PARTITION BY family, left_line) AS share
FROM credited GROUP BY 1, 2, 3
