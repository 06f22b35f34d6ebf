WITH lines AS (SELECT *, 1 AS snapshot FROM ledger_lines)
SELECT * EXCLUDE (snapshot) REPLACE (monetary::DOUBLE AS monetary) FROM @metrics_by_snapshot(lines)
