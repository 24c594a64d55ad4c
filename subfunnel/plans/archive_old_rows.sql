-- Each bill line marked archived when paid through before the month boundary 36 months back.
SELECT prior_bill_id, prior_line_number, paid_through_date,
       coalesce(paid_through_date < CAST(date_trunc('month', DATE '$as_of') AS DATE) - INTERVAL 36 MONTH, FALSE) AS archived
FROM subscriptions
