-- Visits that saw a code at a stage, saw it again at a later one, and ordered with it.
WITH visits AS (SELECT * FROM ($ranked_attribution) v),
stages AS (SELECT * FROM (VALUES ('impression', 1), ('click', 2), ('cart', 3), ('checkout', 4), ('payment', 5), ('order', 6)) s (stage, place)),
seen AS (
    SELECT DISTINCT session_id, activity_date, code, stage FROM ($touchpoint_explode) t
    UNION
    SELECT session_id, activity_date, code, 'order' FROM ($session_purchases) p SEMI JOIN visits USING (session_id, activity_date)
    WHERE code IS NOT NULL
),
placed AS (
    SELECT *, MAX(place) OVER (PARTITION BY session_id, activity_date, code) AS last FROM seen JOIN stages USING (stage)
)
SELECT code, stage, count(*) AS visits, count(*) FILTER (last > place) AS continued, count(*) FILTER (last = 6) AS ordered,
       count(*) FILTER (last > place) / count(*) AS continue_rate, count(*) FILTER (last = 6) / count(*) AS order_rate
FROM placed GROUP BY code, stage
