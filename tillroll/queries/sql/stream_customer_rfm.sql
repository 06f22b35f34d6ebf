WITH lines AS (
    SELECT *, 1 AS snapshot FROM ledger_lines WHERE year(invoice_date) < 2227
    UNION ALL SELECT *, 1 FROM @bookable_feed
)
SELECT * EXCLUDE (snapshot) REPLACE (monetary::DOUBLE AS monetary) FROM @metrics_by_snapshot(lines)
