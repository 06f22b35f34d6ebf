WITH lines AS (FROM ledger_lines UNION ALL FROM @bookable_feed)
SELECT * FROM @sales_by_day(lines)
