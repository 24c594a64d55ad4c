-- Distinct bill lines loaded up to the final boundary.
SELECT DISTINCT prior_bill_id, prior_line_number, resource_id, family, prior_customer_id, prior_product_id,
       purchase_date, paid_through_date, billing_due_date, cancel_date, renewal_date, renewal_bill_id,
       renewal_line_number, expected_receipt, renewal_receipt, prior_revenue, renewal_revenue, loaded_at
FROM subscriptions
WHERE loaded_at <= TIMESTAMP '$until'
