WITH lines AS (
    SELECT *, strftime(invoice_date, '%Y-%m') AS sale_month,
           starts_with(invoice_no, 'C') AS is_return
    FROM @with_amount(ledger_lines)
    WHERE year(invoice_date) < 2227
)
SELECT ['country_month', 'country', 'month', 'total'][grouping(country, sale_month) + 1] AS grain,
       country, sale_month,
       count(DISTINCT invoice_no) FILTER (NOT is_return) AS orders_count,
       count(DISTINCT customer_id) FILTER (customer_id <> -1) AS unique_customers,
       coalesce(sum(amount) FILTER (NOT is_return), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(amount) FILTER (is_return), 0)::DOUBLE AS return_amount,
       coalesce(sum(amount), 0)::DOUBLE AS net_revenue
FROM lines
GROUP BY CUBE (country, sale_month)
