-- Snapshot, current and migration labels per bill line.
WITH mc AS (SELECT DISTINCT customer_id FROM migrations),
ms AS (SELECT DISTINCT resource_id, family, bill_id, line_number FROM migrations),
h AS (SELECT DISTINCT customer_id, snap_start, snap_end, multi_product, category_count FROM customer_history
      WHERE exclude_reason IS NULL AND source_type = '$current_source' AND snap_end BETWEEN DATE '$start' AND DATE '$as_of')
SELECT s.prior_bill_id, s.prior_line_number,
       h.multi_product AS multi_product_hist,
       c.multi_product AS multi_product_current,
       CASE WHEN mc.customer_id IS NOT NULL AND s.prior_customer_id <> $excluded_customer THEN 'Migrated Customer' ELSE 'Other' END AS migrated_customer,
       CASE WHEN ms.resource_id IS NOT NULL THEN 'Migrated Subscription' ELSE 'Other' END AS migrated_subscription,
       CASE WHEN h.category_count >= 4 THEN '4 + Products' WHEN h.category_count = 3 THEN '3 Products'
            WHEN h.category_count = 2 THEN '2 Products' ELSE 'Not 2+ Product' END AS category_band
FROM subscriptions s
LEFT JOIN h ON h.customer_id = s.prior_customer_id AND h.snap_end = s.paid_through_date
LEFT JOIN customer_current c ON c.customer_id = s.prior_customer_id AND c.source_type = '$current_source'
LEFT JOIN mc ON mc.customer_id = s.prior_customer_id
LEFT JOIN ms ON ms.resource_id = s.resource_id AND ms.family = s.family AND ms.bill_id = s.prior_bill_id
            AND ms.line_number = s.prior_line_number
