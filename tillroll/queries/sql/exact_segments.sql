WITH lines AS (SELECT *, 1 AS snapshot FROM ledger_lines WHERE year(invoice_date) < 2227)
SELECT * EXCLUDE (snapshot) FROM @segments_by_snapshot(lines)
