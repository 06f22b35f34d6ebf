SELECT sale.invoice_no, sale.stock_code, sale.description, sale.quantity, sale.invoice_date,
       sale.unit_price, sale.customer_id, sale.country, sale.sales_amount,
       match_type, transaction_status, transaction_status = 'matched_return' AS is_return_processed
FROM @paired_lines
WHERE transaction_status <> 'orphan_return'
