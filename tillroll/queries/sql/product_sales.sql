SELECT stock_code, sum(amount)::DOUBLE AS total_product_sales
FROM @with_amount(ledger_lines)
GROUP BY stock_code
