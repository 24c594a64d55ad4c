-- Merged bill lines: rows up to the mark whose key has no later row, plus one later row per key.
WITH base AS (SELECT DISTINCT * FROM subscriptions WHERE loaded_at <= TIMESTAMP '$mark'),
changes AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY prior_bill_id, prior_line_number ORDER BY loaded_at) AS pick
        FROM subscriptions WHERE loaded_at > TIMESTAMP '$mark'
    ) WHERE pick = 1
),
merged AS (
    SELECT * FROM base b
    WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.prior_bill_id = b.prior_bill_id AND c.prior_line_number = b.prior_line_number)
    UNION ALL
    SELECT * EXCLUDE (pick) FROM changes
)
SELECT prior_bill_id, prior_line_number, resource_id, family, prior_customer_id, prior_product_id,
       purchase_date, paid_through_date, billing_due_date, cancel_date, renewal_date, renewal_bill_id,
       renewal_line_number, expected_receipt, renewal_receipt, prior_revenue, renewal_revenue, loaded_at
FROM merged
