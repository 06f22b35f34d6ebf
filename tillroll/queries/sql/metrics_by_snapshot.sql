-- The input lines carry the "snapshot" that they belong to.
WITH known AS MATERIALIZED (FROM @with_amount(@input) WHERE customer_id <> -1),
invoices AS (
    SELECT snapshot, customer_id, invoice_no, min(invoice_date) AS invoiced, sum(amount) AS net
    FROM known
    GROUP BY ALL
)
SELECT snapshot, customer_id,
       min(invoiced) AS first_purchase,
       max(invoiced) AS last_purchase,
       count(*) FILTER (net > 0 AND NOT starts_with(invoice_no, 'C')) AS frequency,
       sum(net) AS monetary,
       (max(today)::DATE - max(invoiced)::DATE)::INTEGER AS recency
FROM invoices
JOIN (SELECT snapshot, max(invoice_date) AS today FROM known GROUP BY ALL) USING (snapshot)
GROUP BY snapshot, customer_id
