-- Cancellations, rebuys, rate and cancellations per customer by family.
WITH f AS ($winback_flags)
SELECT family, COUNT(*) AS cancellations, CAST(SUM(rebuy_flag) AS BIGINT) AS rebuys,
       COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(rebuy_flag) AS DOUBLE) / COUNT(*) AS rebuy_rate,
       CASE WHEN COUNT(DISTINCT customer_id) <> 0 THEN CAST(COUNT(*) AS DOUBLE) / COUNT(DISTINCT customer_id) END AS cancellations_per_customer
FROM f GROUP BY family
