-- New web purchases per date, session, order code, term, plan and payment class,
-- with one row per session id flagged as the purchase session.
WITH kept AS (
    SELECT activity_date, session_id, code,
           CAST(term_qty AS VARCHAR) || ' ' || term_unit AS product_term,
           CASE lower(subline)
               WHEN 'starter' THEN 'Starter'
               WHEN 'basic' THEN 'Basic'
               WHEN 'standard' THEN 'Standard'
               WHEN 'premium' THEN 'Premium'
               WHEN 'tier 1 premium' THEN 'Premium'
               WHEN 'commerce' THEN 'Commerce'
               WHEN 'commerce plus' THEN 'Commerce Plus'
               WHEN 'pro seo' THEN 'Marketing'
               WHEN 'pro marketing' THEN 'Marketing'
               ELSE subline
           END AS plan_type,
           CASE
               WHEN revenue IS NULL OR revenue = 0 THEN 'Free'
               WHEN revenue > 0 AND trial_converted = 'True' THEN 'Free to Paid'
               WHEN revenue > 0 AND trial_converted = 'False' THEN 'Paid'
           END AS payment_class,
           units, revenue
    FROM purchases
    WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'
      AND line IN ('Websites and Marketing', 'Website Builder')
      AND channel = 'Web'
      AND exclude_reason IS NULL
      AND refunded = FALSE
      AND charged_back = FALSE
      AND purchase_kind = 'New Purchase'
),
grouped AS (
    SELECT activity_date, session_id, code, product_term, plan_type, payment_class,
           CAST(SUM(units) AS BIGINT) AS units,
           CAST(SUM(revenue) AS DECIMAL(28, 2)) AS revenue
    FROM kept
    GROUP BY activity_date, session_id, code, product_term, plan_type, payment_class
)
SELECT activity_date, session_id, code, product_term, plan_type, payment_class, units, revenue,
       CAST(CASE WHEN ROW_NUMBER() OVER (
                PARTITION BY session_id
                ORDER BY code NULLS LAST, product_term NULLS LAST, plan_type NULLS LAST,
                         payment_class NULLS LAST, activity_date) = 1
            THEN 1 ELSE 0 END AS INTEGER) AS purchase_session
FROM grouped
