-- Win-back flags: each cancellation paired with every new first-bill purchase
-- of the same customer and family 30 to 60 days later; flags are existence tests.
WITH eligible AS (
    SELECT *
    FROM subscriptions
    WHERE prior_exclude_reason IS NULL
      AND prior_primary = TRUE
      AND lower(prior_group) <> 'domains'
),
cancellations AS (
    SELECT resource_id, family, prior_customer_id AS customer_id, cancel_date,
           prior_group, prior_subline, prior_line, prior_version
    FROM eligible
    WHERE cancel_date BETWEEN DATE '$start' AND DATE '$as_of' - 60
),
new_purchases AS (
    SELECT prior_customer_id AS customer_id, family, purchase_date,
           prior_group, prior_subline, prior_line, prior_version
    FROM eligible
    WHERE prior_purchase_kind = 'New Purchase'
      AND sequence_number = 1
      AND purchase_date BETWEEN DATE '$start' AND DATE '$as_of' - 1
)
SELECT c.resource_id, c.family, c.customer_id, c.cancel_date,
       CAST(COALESCE(MAX(CASE WHEN n.customer_id IS NOT NULL THEN 1 END), 0) AS INTEGER) AS rebuy_flag,
       CAST(COALESCE(MAX(CASE WHEN n.prior_group = c.prior_group THEN 1 END), 0) AS INTEGER) AS group_flag,
       CAST(COALESCE(MAX(CASE WHEN n.prior_subline = c.prior_subline THEN 1 END), 0) AS INTEGER) AS subline_flag,
       CAST(COALESCE(MAX(CASE WHEN n.prior_line = c.prior_line THEN 1 END), 0) AS INTEGER) AS line_flag,
       CAST(COALESCE(MAX(CASE WHEN n.prior_version = c.prior_version THEN 1 END), 0) AS INTEGER) AS version_flag
FROM cancellations c
LEFT JOIN new_purchases n
  ON n.customer_id = c.customer_id
 AND n.family = c.family
 AND n.purchase_date BETWEEN c.cancel_date + 30 AND c.cancel_date + 60
GROUP BY c.resource_id, c.family, c.customer_id, c.cancel_date
