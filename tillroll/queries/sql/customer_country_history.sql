WITH days AS (
    SELECT customer_id, invoice_date::DATE AS day, country
    FROM ledger_lines
    WHERE year(invoice_date) < 2227 AND customer_id <> -1 AND country <> 'Unknown'
    GROUP BY customer_id, day, country
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY count(*) DESC, country) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day)
              - row_number() OVER (PARTITION BY customer_id, country ORDER BY day) AS run
    FROM days
)
SELECT customer_id, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY customer_id ORDER BY min(day)) AS valid_to,
       country, count(*) AS trading_days
FROM numbered
GROUP BY customer_id, country, run
