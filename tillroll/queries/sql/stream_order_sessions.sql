WITH lines AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)
              > INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM @with_amount(feed_lines))
    WHERE invoice_date IS NOT NULL AND customer_id <> -1 AND NOT starts_with(invoice_no, 'C')
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY invoice_date)
              AS session_no
    FROM lines
)
SELECT customer_id,
       min(invoice_date) AS session_start,
       max(invoice_date) AS session_end,
       count(DISTINCT invoice_no) AS orders_count,
       count(*) AS line_count,
       sum(amount)::DOUBLE AS revenue
FROM numbered
GROUP BY customer_id, session_no
