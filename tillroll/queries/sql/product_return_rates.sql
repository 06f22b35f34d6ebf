WITH lines AS (
    SELECT *, starts_with(invoice_no, 'C') AS is_return
    FROM @with_amount(ledger_lines)
    WHERE stock_code NOT IN ('DOT', 'POST', 'D')
)
SELECT stock_code,
       coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
       coalesce(sum(amount) FILTER (NOT is_return), 0)::DOUBLE AS gross_revenue,
       coalesce(-sum(quantity) FILTER (is_return), 0)::BIGINT AS units_returned,
       coalesce(-sum(amount) FILTER (is_return), 0)::DOUBLE AS refunded,
       count(DISTINCT customer_id) FILTER (is_return AND customer_id <> -1) AS returning_customers,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM lines
WHERE if(is_return, quantity < 0, quantity > 0)
GROUP BY stock_code
