SELECT invoice_date::DATE AS sale_date,
       count(DISTINCT invoice_no) AS orders_count,
       count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS items_sold,
       sum(amount)::DOUBLE AS daily_revenue
FROM @with_amount(@input)
GROUP BY ALL
