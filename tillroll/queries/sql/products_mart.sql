SELECT stock_code, description,
       count(DISTINCT invoice_no) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(amount)::DOUBLE AS total_revenue
FROM @with_amount(ledger_lines)
WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY ALL
