SELECT invoice_no, invoice_date, customer_id, country,
       count(stock_code) AS unique_items,
       sum(quantity)::BIGINT AS total_items,
       sum(amount)::DOUBLE AS invoice_total
FROM @with_amount(ledger_lines)
GROUP BY ALL
