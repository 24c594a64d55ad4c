-- Whether sessions and purchases span the same dates within the range.
WITH a AS (SELECT DISTINCT activity_date AS d FROM sessions WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'),
b AS (SELECT DISTINCT activity_date AS d FROM purchases WHERE activity_date BETWEEN DATE '$lo' AND DATE '$hi'),
s AS (
    SELECT (SELECT MIN(d) FROM a) AS min_a, (SELECT MAX(d) FROM a) AS max_a,
           (SELECT MIN(d) FROM b) AS min_b, (SELECT MAX(d) FROM b) AS max_b,
           (SELECT COUNT(*) FROM (SELECT d FROM a EXCEPT SELECT d FROM b)) +
           (SELECT COUNT(*) FROM (SELECT d FROM b EXCEPT SELECT d FROM a)) AS one_side
),
v AS (
    SELECT min_a IS NULL OR min_b IS NULL AS empty,
           abs(min_a - min_b) AS gmin, abs(max_a - max_b) AS gmax, one_side FROM s
)
SELECT 'date_alignment' AS check_name, 'sessions~purchases' AS subject, 'min_date_gap' AS metric,
       CASE WHEN empty THEN NULL ELSE CAST(gmin AS DOUBLE) END AS value,
       CASE WHEN empty OR gmin > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM v
UNION ALL SELECT 'date_alignment', 'sessions~purchases', 'max_date_gap', CASE WHEN empty THEN NULL ELSE CAST(gmax AS DOUBLE) END,
       CASE WHEN empty OR gmax > 0 THEN 'FAIL' ELSE 'PASS' END FROM v
UNION ALL SELECT 'date_alignment', 'sessions~purchases', 'dates_only_in_one', CASE WHEN empty THEN NULL ELSE CAST(one_side AS DOUBLE) END,
       CASE WHEN empty THEN 'FAIL' WHEN one_side > 0 THEN 'WARN' ELSE 'PASS' END FROM v
