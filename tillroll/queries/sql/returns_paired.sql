SELECT coalesce(sale.stock_code, refund.stock_code) AS stock_code,
       sale.invoice_no AS original_invoice, sale.customer_id AS original_customer_id,
       sale.quantity AS original_quantity, sale.sales_amount AS original_amount,
       refund.invoice_no AS return_invoice, refund.customer_id AS return_customer_id,
       refund.quantity AS return_quantity, refund.sales_amount AS return_amount,
       match_type, transaction_status
FROM @paired_lines
