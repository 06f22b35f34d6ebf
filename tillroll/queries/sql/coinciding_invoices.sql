WITH filled AS @with_first_fills(@coerce_types),
kept AS MATERIALIZED @with_repairs(filled),
anchors AS (
    SELECT invoice_date, customer_id
    FROM kept
    WHERE invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_date, customer_id) = 1
)
SELECT invoice_date, customer_id, invoices, count(*) AS line_count,
       sum(invoices - 1)::BIGINT AS added_rows
FROM kept
JOIN (SELECT *, count(*) AS invoices FROM anchors GROUP BY ALL) USING (invoice_date, customer_id)
WHERE invoices > 1
GROUP BY ALL
