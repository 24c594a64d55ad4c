-- Actuals per day, Sunday week and month for the current and prior year.
WITH facts AS (SELECT * FROM ($renewal_facts_stacked) f),
cal AS (SELECT * FROM ($relative_calendar) c),
dated AS (SELECT * FROM facts JOIN cal ON facts.bill_date = cal.calendar_date),
daily AS (
    SELECT * FROM dated
    WHERE date_period IN ('Current Year', 'Prior Year (1)')
),
daily_kept AS (
    SELECT * FROM daily WHERE relative_date > (SELECT MIN(bill_date) FROM daily)
),
cells AS (
    SELECT 'Daily' AS grain, relative_date AS period, date_period AS period_label, basis, family, region,
           renewal_revenue, renewal_month_qty, renewal_qty, expiry_qty
    FROM daily_kept
    UNION ALL
    SELECT 'Weekly', relative_week, week_period, basis, family, region,
           renewal_revenue, renewal_month_qty, renewal_qty, expiry_qty
    FROM dated
    WHERE week_period IN ('Current Year', 'Prior Year (1)') AND relative_week > max_date_week - 91
    UNION ALL
    SELECT 'Monthly', relative_month, month_period, basis, family, region,
           renewal_revenue, renewal_month_qty, renewal_qty, expiry_qty
    FROM dated
    WHERE month_period IN ('Current Year', 'Prior Year (1)')
)
SELECT grain, period, period_label, basis, family, region,
       CAST(SUM(renewal_revenue) AS DECIMAL(28, 2)) AS revenue,
       CAST(SUM(renewal_month_qty) AS BIGINT) AS product_months,
       CAST(SUM(renewal_qty) AS BIGINT) AS renewals,
       CAST(SUM(expiry_qty) AS BIGINT) AS expiries
FROM cells
GROUP BY grain, period, period_label, basis, family, region
