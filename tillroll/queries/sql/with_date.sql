SELECT * REPLACE (coalesce(
    invoice_date,
    CASE WHEN invoice_no IS NOT NULL THEN min(invoice_date) OVER (PARTITION BY invoice_no) END,
    TIMESTAMP '2227-01-01') AS invoice_date)
FROM @input
