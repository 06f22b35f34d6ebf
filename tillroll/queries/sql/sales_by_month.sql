SELECT strftime(invoice_date, '%Y-%m') AS sale_month,
       count(DISTINCT invoice_no) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS items_sold,
       sum(amount)::DOUBLE AS monthly_revenue
FROM @with_amount(@input)
GROUP BY ALL
