-- Calendar from the earliest bill date to yesterday, aligned with prior years by
-- multiples of 364 days (days, Sunday weeks) and of 12 months.
WITH bounds AS (
    SELECT least(MIN(billing_due_date), MIN(paid_through_date), MIN(renewal_date)) AS start_date,
           DATE '$as_of' - 1 AS max_date
    FROM subscriptions
),
days AS (
    SELECT CAST(g.d AS DATE) AS calendar_date, b.max_date
    FROM bounds b, generate_series(CAST(b.start_date AS TIMESTAMP), CAST(b.max_date AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
),
k AS (
    SELECT calendar_date, max_date,
           (max_date - calendar_date) // 364 AS k_day,
           ((max_date - CAST(dayofweek(max_date) AS INTEGER)) - (calendar_date - CAST(dayofweek(calendar_date) AS INTEGER))) // 364 AS k_week,
           ((year(max_date) - year(calendar_date)) * 12 + month(max_date) - month(calendar_date)) // 12 AS k_month
    FROM days
),
cal AS (
    SELECT calendar_date, max_date,
           CAST(calendar_date + CAST(364 * k_day AS INTEGER) AS DATE) AS relative_date,
           CAST(calendar_date - CAST(dayofweek(calendar_date) AS INTEGER) + CAST(364 * k_week AS INTEGER) AS DATE) AS relative_week,
           CAST(CAST(date_trunc('month', calendar_date) AS DATE) + to_months(CAST(12 * k_month AS INTEGER)) AS DATE) AS relative_month,
           CASE WHEN k_day = 0 THEN 'Current Year' ELSE 'Prior Year (' || k_day || ')' END AS date_period,
           CASE WHEN k_week = 0 THEN 'Current Year' ELSE 'Prior Year (' || k_week || ')' END AS week_period,
           CASE WHEN k_month = 0 THEN 'Current Year' ELSE 'Prior Year (' || k_month || ')' END AS month_period,
           CASE WHEN dayofweek(max_date) = 6 THEN max_date + 1
                ELSE max_date - CAST(dayofweek(max_date) AS INTEGER) END AS anchor_date_week,
           CASE WHEN max_date = last_day(max_date) THEN max_date + 1
                ELSE CAST(date_trunc('month', max_date) AS DATE) END AS anchor_date_month,
           max_date - CAST((dayofweek(max_date) + 1) % 7 AS INTEGER) AS max_date_week,
           CASE WHEN max_date = last_day(max_date) THEN max_date + 1
                ELSE CAST(date_trunc('month', max_date) AS DATE) END AS max_date_month
    FROM k
)
SELECT * FROM cal
WHERE date_period IN ('Current Year', 'Prior Year (1)', 'Prior Year (2)')
   OR week_period IN ('Current Year', 'Prior Year (1)', 'Prior Year (2)')
   OR month_period IN ('Current Year', 'Prior Year (1)', 'Prior Year (2)')
