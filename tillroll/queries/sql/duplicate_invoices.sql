WITH lines AS (SELECT * FROM ledger_lines UNION ALL SELECT * FROM desk_lines),
orders AS (
    SELECT invoice_no, customer_id, min(invoice_date) AS invoice_date,
           list_sort(list((stock_code, quantity, unit_price))) AS items,
           count(*) AS line_count, sum(amount)::DOUBLE AS invoice_total
    FROM @with_amount(lines)
    WHERE year(invoice_date) < 2227 AND customer_id <> -1
      AND invoice_no <> '2727272727' AND NOT starts_with(invoice_no, 'C')
    GROUP BY invoice_no, customer_id
),
linked AS (
    SELECT *, CASE WHEN invoice_date <= lag(invoice_date) OVER twins + INTERVAL 24 HOURS
                   THEN lag(invoice_no) OVER twins END AS duplicate_of
    FROM orders
    WINDOW twins AS (PARTITION BY customer_id, items ORDER BY invoice_date, invoice_no)
)
SELECT invoice_no, customer_id, invoice_date, duplicate_of,
       last_value(CASE WHEN duplicate_of IS NULL THEN invoice_no END IGNORE NULLS)
           OVER (PARTITION BY customer_id, items ORDER BY invoice_date, invoice_no)
           AS original_invoice,
       line_count, invoice_total
FROM linked
QUALIFY duplicate_of IS NOT NULL
