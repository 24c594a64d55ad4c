-- Every tracking code seen per eligible session-day and funnel stage.
WITH eligible AS (
    SELECT DISTINCT *
    FROM sessions
    WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'
      AND sales_eligible = TRUE AND session_id IS NOT NULL AND exclude_reason IS NULL
),
lists AS (
    SELECT session_id, activity_date, 'payment' AS stage, payment_codes AS codes FROM eligible
    UNION ALL SELECT session_id, activity_date, 'checkout', checkout_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, 'cart', cart_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, 'click', click_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, 'impression', impression_codes FROM eligible
)
SELECT DISTINCT session_id, activity_date, stage, code
FROM (SELECT session_id, activity_date, stage, unnest(string_split(coalesce(codes, ''), '|~|')) AS code FROM lists)
WHERE code <> ''
