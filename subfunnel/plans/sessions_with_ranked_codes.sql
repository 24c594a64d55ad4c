-- Eligible session-days holding a ranked code as a whole token, with the best rank.
WITH eligible AS (
    SELECT DISTINCT *
    FROM sessions
    WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'
      AND sales_eligible = TRUE AND session_id IS NOT NULL AND exclude_reason IS NULL
),
lists AS (
    SELECT session_id, activity_date, payment_codes AS codes FROM eligible
    UNION ALL SELECT session_id, activity_date, checkout_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, cart_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, click_codes FROM eligible
    UNION ALL SELECT session_id, activity_date, impression_codes FROM eligible
),
tokens AS (
    SELECT session_id, activity_date, unnest(string_split(coalesce(codes, ''), '|~|')) AS code FROM lists
)
SELECT t.session_id, t.activity_date, CAST(MIN(r.rank) AS INTEGER) AS best_rank
FROM tokens t JOIN code_ranking r ON r.code = t.code
GROUP BY t.session_id, t.activity_date
