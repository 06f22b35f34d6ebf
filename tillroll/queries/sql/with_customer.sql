SELECT * REPLACE (coalesce(
    customer_id,
    CASE WHEN invoice_no IS NOT NULL THEN min(customer_id) OVER (PARTITION BY invoice_no) END,
    -1) AS customer_id)
FROM @input
