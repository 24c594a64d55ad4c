-- One MD5 key per distinct dimension tuple; NULL is written '~', text as length ':' text.
WITH t AS (SELECT DISTINCT family, prior_region, prior_customer_type, prior_term_unit FROM subscriptions)
SELECT family, prior_region, prior_customer_type, prior_term_unit,
       md5(concat_ws('|',
           CASE WHEN family IS NULL THEN '~' ELSE length(family) || ':' || family END,
           CASE WHEN prior_region IS NULL THEN '~' ELSE length(prior_region) || ':' || prior_region END,
           CASE WHEN prior_customer_type IS NULL THEN '~' ELSE length(prior_customer_type) || ':' || prior_customer_type END,
           CASE WHEN prior_term_unit IS NULL THEN '~' ELSE length(prior_term_unit) || ':' || prior_term_unit END)) AS dim_key
FROM t
