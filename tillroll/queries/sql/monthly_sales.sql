SELECT * FROM @sales_by_month(ledger_lines) ORDER BY sale_month
