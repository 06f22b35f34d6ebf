SELECT customer_id,
       count(DISTINCT invoice_no) AS total_orders,
       sum(quantity)::BIGINT AS total_items_purchased,
       sum(amount)::DOUBLE AS total_spent,
       min(invoice_date) AS first_purchase_date,
       max(invoice_date) AS last_purchase_date
FROM @with_amount(@input)
GROUP BY customer_id
