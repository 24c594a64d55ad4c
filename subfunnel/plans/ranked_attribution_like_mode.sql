-- Attribution with pattern matching: a ranked code is found when a wrapped list
-- matches LIKE '%|~|code|~|%'; the stage is the first wrapped list matching '%code%'.
WITH eligible AS (
    SELECT DISTINCT *
    FROM sessions
    WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'
      AND sales_eligible = TRUE AND session_id IS NOT NULL AND exclude_reason IS NULL
),
wrapped AS (
    SELECT session_id, activity_date,
           '|~|' || coalesce(payment_codes, '') || '|~|' AS w1,
           '|~|' || coalesce(checkout_codes, '') || '|~|' AS w2,
           '|~|' || coalesce(cart_codes, '') || '|~|' AS w3,
           '|~|' || coalesce(click_codes, '') || '|~|' AS w4,
           '|~|' || coalesce(impression_codes, '') || '|~|' AS w5
    FROM eligible
),
found AS (
    SELECT w.session_id, w.activity_date, r.code, r.rank
    FROM wrapped w JOIN code_ranking r
      ON w.w1 LIKE '%|~|' || r.code || '|~|%' OR w.w2 LIKE '%|~|' || r.code || '|~|%'
      OR w.w3 LIKE '%|~|' || r.code || '|~|%' OR w.w4 LIKE '%|~|' || r.code || '|~|%'
      OR w.w5 LIKE '%|~|' || r.code || '|~|%'
),
best AS (
    SELECT session_id, activity_date, arg_min(code, rank) AS code
    FROM found GROUP BY session_id, activity_date
),
staged AS (
    SELECT b.session_id, b.activity_date, b.code,
           MIN(CASE WHEN w.w1 LIKE '%' || b.code || '%' THEN 1
                    WHEN w.w2 LIKE '%' || b.code || '%' THEN 2
                    WHEN w.w3 LIKE '%' || b.code || '%' THEN 3
                    WHEN w.w4 LIKE '%' || b.code || '%' THEN 4
                    WHEN w.w5 LIKE '%' || b.code || '%' THEN 5 END) AS stage_order
    FROM best b JOIN wrapped w ON w.session_id = b.session_id AND w.activity_date = b.activity_date
    GROUP BY b.session_id, b.activity_date, b.code
),
orders AS (
    SELECT session_id, activity_date, MIN(code) AS order_code
    FROM ($session_purchases) bought
    WHERE session_id IS NOT NULL
    GROUP BY session_id, activity_date
),
keys AS (SELECT DISTINCT session_id, activity_date FROM eligible)
SELECT k.session_id, k.activity_date,
       coalesce(o.order_code, s.code, 'Not attributed') AS winning_code,
       CASE WHEN o.order_code IS NOT NULL THEN 'order'
            WHEN s.code IS NOT NULL THEN coalesce(
                CASE s.stage_order WHEN 1 THEN 'payment' WHEN 2 THEN 'checkout' WHEN 3 THEN 'cart'
                                   WHEN 4 THEN 'click' WHEN 5 THEN 'impression' END, 'Unknown')
            ELSE 'Unknown' END AS stage
FROM keys k
LEFT JOIN orders o ON o.session_id = k.session_id AND o.activity_date = k.activity_date
LEFT JOIN staged s ON s.session_id = k.session_id AND s.activity_date = k.activity_date
