-- Renewal rate, on-time rate and receipt retention by basis, year and family.
WITH sums AS (
    SELECT basis, CAST(year(bill_date) AS INTEGER) AS year, family,
           CAST(SUM(expiry_qty) AS BIGINT) AS expiry_qty,
           CAST(SUM(renewal_qty) AS BIGINT) AS renewal_qty,
           SUM(ontime_renewal_qty) AS ontime_renewal_qty,
           SUM(renewal_receipt) AS renewal_receipt,
           SUM(potential_receipt) AS potential_receipt
    FROM ($renewal_facts_stacked) f
    GROUP BY 1, 2, 3
)
SELECT basis, year, family, expiry_qty, renewal_qty,
       CASE WHEN expiry_qty <> 0 THEN CAST(renewal_qty AS DOUBLE) / expiry_qty END AS renewal_rate,
       CASE WHEN expiry_qty <> 0 THEN CAST(ontime_renewal_qty AS DOUBLE) / expiry_qty END AS ontime_rate,
       CASE WHEN potential_receipt <> 0 THEN CAST(renewal_receipt AS DOUBLE) / CAST(potential_receipt AS DOUBLE) END AS receipt_retention
FROM sums
