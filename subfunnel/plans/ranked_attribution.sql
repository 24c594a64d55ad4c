-- Winning code and stage per eligible session-day: the order's code, else the
-- best-ranked whole token of any funnel list, else 'Not attributed'.
WITH eligible AS (
    SELECT DISTINCT *
    FROM sessions
    WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'
      AND sales_eligible = TRUE AND session_id IS NOT NULL AND exclude_reason IS NULL
),
lists AS (
    SELECT session_id, activity_date, 1 AS stage_order, 'payment' AS stage, payment_codes AS codes FROM eligible
    UNION ALL SELECT session_id, activity_date, 2, 'checkout', checkout_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, 3, 'cart', cart_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, 4, 'click', click_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, 5, 'impression', impression_codes FROM eligible
),
tokens AS (
    SELECT session_id, activity_date, stage_order, stage,
           unnest(string_split(coalesce(codes, ''), '|~|')) AS code
    FROM lists
),
ranked AS (
    SELECT t.session_id, t.activity_date, t.code, r.rank, t.stage,
           ROW_NUMBER() OVER (PARTITION BY t.session_id, t.activity_date ORDER BY r.rank, t.stage_order) AS pick
    FROM tokens t JOIN code_ranking r ON r.code = t.code
),
orders AS (
    SELECT session_id, activity_date, MIN(code) AS order_code
    FROM ($session_purchases) bought
    WHERE session_id IS NOT NULL
    GROUP BY session_id, activity_date
),
keys AS (SELECT DISTINCT session_id, activity_date FROM eligible)
SELECT k.session_id, k.activity_date,
       coalesce(o.order_code, b.code, 'Not attributed') AS winning_code,
       CASE WHEN o.order_code IS NOT NULL THEN 'order'
            WHEN b.code IS NOT NULL THEN b.stage
            ELSE 'Unknown' END AS stage
FROM keys k
LEFT JOIN orders o ON o.session_id = k.session_id AND o.activity_date = k.activity_date
LEFT JOIN (SELECT * FROM ranked WHERE pick = 1) b ON b.session_id = k.session_id AND b.activity_date = k.activity_date
