SELECT *, stock_code IS NOT NULL AND stock_code NOT IN ('DOT', 'POST', 'D') AS is_product
FROM @with_amount(ledger_lines)
WHERE year(invoice_date) < 2227 AND quantity > 0 AND unit_price > 0
  AND NOT starts_with(invoice_no, 'C')
