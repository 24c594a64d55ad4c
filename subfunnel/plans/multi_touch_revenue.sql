-- Revenue of each visit shared equally among its codes, beside what the winning code gets.
WITH visits AS (SELECT * FROM ($ranked_attribution) v),
bought AS (SELECT * FROM ($session_purchases) p),
money AS (
    SELECT v.session_id, v.activity_date, v.winning_code, coalesce(SUM(b.revenue), 0) AS revenue
    FROM visits v LEFT JOIN bought b USING (session_id, activity_date) GROUP BY 1, 2, 3
),
codes AS (
    SELECT session_id, activity_date, code FROM ($touchpoint_explode) t
    UNION
    SELECT session_id, activity_date, code FROM bought SEMI JOIN visits USING (session_id, activity_date) WHERE code IS NOT NULL
),
parts AS (
    SELECT coalesce(c.code, 'Not attributed') AS code, 1 AS visits,
           CAST(m.revenue AS DOUBLE) / count(*) OVER (PARTITION BY m.session_id, m.activity_date) AS shared, 0 AS ranked
    FROM money m LEFT JOIN codes c USING (session_id, activity_date)
    UNION ALL SELECT winning_code, 0, 0, revenue FROM money
    UNION ALL SELECT 'Not attributed', 0, 0, 0
)
SELECT code, CAST(SUM(visits) AS BIGINT) AS visits, SUM(shared) AS shared_revenue, CAST(SUM(ranked) AS DECIMAL(28, 2)) AS ranked_revenue
FROM parts GROUP BY code
