-- Cancellations, rebuys, rate and cancellations per customer over all families together.
WITH f AS ($winback_flags)
SELECT COUNT(*) AS cancellations, CAST(COALESCE(SUM(rebuy_flag), 0) AS BIGINT) AS rebuys,
       COUNT(DISTINCT customer_id) AS customers,
       CASE WHEN COUNT(*) <> 0 THEN CAST(SUM(rebuy_flag) AS DOUBLE) / COUNT(*) END AS rebuy_rate,
       CASE WHEN COUNT(DISTINCT customer_id) <> 0 THEN CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT customer_id) END AS cancellations_per_customer
FROM f
