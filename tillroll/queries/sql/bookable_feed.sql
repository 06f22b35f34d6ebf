SELECT * EXCLUDE (line_id, sent_at) REPLACE (
    coalesce(invoice_no, '2727272727') AS invoice_no, coalesce(customer_id, -1) AS customer_id,
    coalesce(unit_price, 0) AS unit_price, coalesce(country, 'Unknown') AS country)
FROM (SELECT DISTINCT * FROM feed_lines)
WHERE invoice_date IS NOT NULL
