-- Survival of newly bought subscriptions over successive renewals, by month of purchase and family.
WITH lines AS (
    SELECT * FROM subscriptions
    WHERE paid_through_date BETWEEN DATE '$start' AND DATE '$as_of' AND prior_exclude_reason IS NULL AND sequence_number >= 1
),
firsts AS (
    SELECT resource_id, date_trunc('month', purchase_date)::DATE AS cohort_month, family
    FROM lines WHERE sequence_number = 1
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY purchase_date, family NULLS LAST) = 1
),
rates AS (
    SELECT f.cohort_month, f.family, l.sequence_number,
           count(DISTINCT l.resource_id) AS expired,
           count(DISTINCT CASE WHEN l.renewal_purchase_kind = 'Renewal' THEN l.resource_id END) AS renewed
    FROM lines l JOIN firsts f USING (resource_id)
    GROUP BY 1, 2, 3
)
SELECT *, renewed / expired AS renewal_rate,
       product(renewed / expired) OVER (PARTITION BY cohort_month, family ORDER BY sequence_number) AS survival
FROM rates
