WITH cells AS (
    SELECT sales_day_of_week, unnest(range(24))::INTEGER AS sales_hour
    FROM (SELECT unnest(range(1, 8))::INTEGER AS sales_day_of_week)
)
SELECT sales_day_of_week, sales_hour,
       count(DISTINCT invoice_no) AS orders_count,
       coalesce(sum(quantity), 0)::BIGINT AS items_sold,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       revenue / nullif(orders_count, 0) AS avg_order_value
FROM cells
LEFT JOIN @purchases
  ON dayofweek(invoice_date) + 1 = sales_day_of_week AND hour(invoice_date) = sales_hour
GROUP BY sales_day_of_week, sales_hour
