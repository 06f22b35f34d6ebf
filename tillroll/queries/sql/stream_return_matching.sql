WITH lines AS MATERIALIZED (
    SELECT DISTINCT * FROM @with_amount(feed_lines)
    WHERE customer_id <> -1 AND stock_code NOT IN ('DOT', 'POST', 'D')
)
SELECT s.line_id AS sale_line_id, r.line_id AS return_line_id,
       s.invoice_no AS original_invoice, r.invoice_no AS return_invoice,
       customer_id, stock_code, s.amount::DOUBLE AS amount
FROM lines s JOIN lines r USING (customer_id, stock_code, country)
WHERE starts_with(r.invoice_no, 'C') AND NOT starts_with(s.invoice_no, 'C')
  AND s.amount = abs(r.amount)
  AND r.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 720 HOURS
