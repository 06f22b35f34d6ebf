SELECT * FROM @sales_by_day(ledger_lines) ORDER BY sale_date
