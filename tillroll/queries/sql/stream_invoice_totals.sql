SELECT invoice_no,
       coalesce(min(invoice_date), TIMESTAMP '2227-01-01') AS invoice_date,
       coalesce(min(customer_id), -1) AS customer_id,
       coalesce(min(country), 'Unknown') AS country,
       count(*) AS line_count,
       sum(quantity)::BIGINT AS total_items,
       sum(amount)::DOUBLE AS invoice_total
FROM (SELECT DISTINCT * FROM @with_amount(feed_lines))
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
