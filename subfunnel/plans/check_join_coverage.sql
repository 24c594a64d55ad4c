-- Purchase codes without a ranking entry: share, number and rows.
WITH c AS (
    SELECT code, COUNT(*) AS n, code IN (SELECT code FROM code_ranking) AS known
    FROM purchases WHERE code IS NOT NULL GROUP BY code
),
s AS (
    SELECT COUNT(*) AS codes, COUNT(*) FILTER (WHERE NOT known) AS unmatched,
           coalesce(SUM(n) FILTER (WHERE NOT known), 0) AS rows_unmatched
    FROM c
),
v AS (SELECT CASE WHEN codes <> 0 THEN 100.0 * unmatched / codes END AS pct, unmatched, rows_unmatched FROM s)
SELECT 'join_coverage' AS check_name, 'purchases.code' AS subject, 'unmatched_pct' AS metric, CAST(pct AS DOUBLE) AS value,
       CASE WHEN pct > 99 THEN 'WARN' ELSE 'PASS' END AS status FROM v
UNION ALL SELECT 'join_coverage', 'purchases.code', 'unmatched_codes', CAST(unmatched AS DOUBLE),
       CASE WHEN unmatched > 50 THEN 'WARN' ELSE 'PASS' END FROM v
UNION ALL SELECT 'join_coverage', 'purchases.code', 'unmatched_rows', CAST(rows_unmatched AS DOUBLE), 'INFO' FROM v
