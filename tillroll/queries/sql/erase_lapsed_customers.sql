WITH erased AS MATERIALIZED (
    SELECT * REPLACE (
        if(max(invoice_date) FILTER (year(invoice_date) < 2227) OVER (PARTITION BY customer_id)
               < '2024-01-01',
           -1, customer_id) AS customer_id)
    FROM main.ledger_lines
)
FROM (
    WITH ledger_lines AS (FROM erased)
    SELECT totals.*, recency, frequency, monetary
    FROM @totals_by_customer(ledger_lines) totals LEFT JOIN @rfm_metrics USING (customer_id)
)
