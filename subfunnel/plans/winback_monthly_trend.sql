-- Cancellations, rebuys and rebuy rate by month of cancellation.
WITH f AS ($winback_flags)
SELECT CAST(date_trunc('month', cancel_date) AS DATE) AS cancel_month, COUNT(*) AS cancellations,
       CAST(SUM(rebuy_flag) AS BIGINT) AS rebuys, CAST(SUM(rebuy_flag) AS DOUBLE) / COUNT(*) AS rebuy_rate
FROM f GROUP BY 1
