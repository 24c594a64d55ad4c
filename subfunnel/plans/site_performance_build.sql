-- Site performance: eligible sessions joined to their purchase rows, session
-- measures counted on the first row of each session-day, attributed, grouped by
-- raw dimensions, placeholders applied after grouping, then the code's groups.
WITH eligible AS (
    SELECT DISTINCT *
    FROM sessions
    WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'
      AND sales_eligible = TRUE AND session_id IS NOT NULL AND exclude_reason IS NULL
),
bought AS ($session_purchases),
attributed AS ($ranked_attribution),
joined AS (
    SELECT s.session_id, s.activity_date, s.channel, s.device, s.region, s.customer_state, s.landing_group,
           s.country, s.page_paths, s.business_unit, s.session_cnt, s.advance_cnt, s.new_revenue_session_cnt,
           b.code AS order_code, b.product_term, b.plan_type, b.payment_class, b.units, b.revenue, b.purchase_session,
           ROW_NUMBER() OVER (
               PARTITION BY s.session_id, s.activity_date
               ORDER BY b.code NULLS LAST, b.product_term NULLS LAST, b.plan_type NULLS LAST,
                        b.payment_class NULLS LAST, s.channel NULLS LAST, s.device NULLS LAST,
                        s.region NULLS LAST, s.customer_state NULLS LAST, s.landing_group NULLS LAST,
                        s.country NULLS LAST, s.page_paths NULLS LAST, s.business_unit NULLS LAST,
                        s.session_cnt NULLS LAST, s.advance_cnt NULLS LAST, s.new_revenue_session_cnt NULLS LAST) AS pick
    FROM eligible s
    LEFT JOIN bought b ON b.session_id = s.session_id AND b.activity_date = s.activity_date
),
grouped AS (
    SELECT j.activity_date, j.channel, j.device, j.region, j.customer_state, j.landing_group, j.country,
           j.page_paths, j.business_unit, a.winning_code, a.stage, j.order_code, j.product_term, j.plan_type,
           j.payment_class,
           COUNT(DISTINCT j.session_id) AS sessions,
           CAST(SUM(CASE WHEN j.pick = 1 THEN j.session_cnt ELSE 0 END) AS BIGINT) AS session_cnt,
           CAST(SUM(CASE WHEN j.pick = 1 THEN j.advance_cnt ELSE 0 END) AS BIGINT) AS advance_sessions,
           CAST(SUM(CASE WHEN j.pick = 1 THEN j.new_revenue_session_cnt ELSE 0 END) AS BIGINT) AS new_revenue_sessions,
           CAST(SUM(j.purchase_session) AS BIGINT) AS purchase_sessions,
           CAST(SUM(j.units) AS BIGINT) AS units,
           CAST(SUM(j.revenue) AS DECIMAL(28, 2)) AS revenue
    FROM joined j
    JOIN attributed a ON a.session_id = j.session_id AND a.activity_date = j.activity_date
    GROUP BY j.activity_date, j.channel, j.device, j.region, j.customer_state, j.landing_group, j.country,
             j.page_paths, j.business_unit, a.winning_code, a.stage, j.order_code, j.product_term, j.plan_type,
             j.payment_class
)
SELECT g.activity_date,
       coalesce(g.channel, 'Unknown') AS channel, coalesce(g.device, 'Unknown') AS device,
       coalesce(g.region, 'Unknown') AS region, coalesce(g.customer_state, 'Unknown') AS customer_state,
       coalesce(g.landing_group, 'Unknown') AS landing_group, coalesce(g.country, 'Unknown') AS country,
       coalesce(g.page_paths, 'Unknown') AS page_paths, coalesce(g.business_unit, 'Unknown') AS business_unit,
       g.winning_code, g.stage,
       coalesce(g.order_code, 'N/A') AS order_code, coalesce(g.product_term, 'N/A') AS product_term,
       coalesce(g.plan_type, 'N/A') AS plan_type, coalesce(g.payment_class, 'N/A') AS payment_class,
       g.sessions, g.session_cnt, g.advance_sessions, g.new_revenue_sessions, g.purchase_sessions, g.units, g.revenue,
       cg.code_group
FROM grouped g
LEFT JOIN (SELECT DISTINCT code, code_group FROM code_groups) cg ON cg.code = g.winning_code
