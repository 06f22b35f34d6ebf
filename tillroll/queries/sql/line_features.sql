WITH flagged AS @with_special_flag(ledger_lines)
SELECT * FROM @with_sales_features(flagged)
