-- Priority of codes from purchases: earning codes by revenue, then the rest by units, ties by code.
WITH per_code AS (
    SELECT code, CAST(SUM(revenue) AS DECIMAL(28, 2)) AS revenue, CAST(SUM(units) AS BIGINT) AS units
    FROM ($session_purchases) bought
    WHERE code IS NOT NULL
    GROUP BY code
)
SELECT code,
       CAST(ROW_NUMBER() OVER (
           ORDER BY CASE WHEN revenue > 0 THEN 0 ELSE 1 END,
                    CASE WHEN revenue > 0 THEN revenue END DESC NULLS LAST,
                    CASE WHEN revenue > 0 THEN 0 ELSE units END DESC NULLS LAST, code) AS INTEGER) AS rank,
       revenue, units
FROM per_code
