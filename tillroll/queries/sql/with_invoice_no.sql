WITH unnumbered AS MATERIALIZED (SELECT * FROM @input),
anchors AS (
    SELECT invoice_no, invoice_date, customer_id
    FROM unnumbered
    WHERE invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_date, customer_id) = 1
)
SELECT l.* REPLACE (coalesce(l.invoice_no, a.invoice_no, '2727272727') AS invoice_no)
FROM unnumbered l
LEFT JOIN anchors a ON a.invoice_date = l.invoice_date AND a.customer_id = l.customer_id
