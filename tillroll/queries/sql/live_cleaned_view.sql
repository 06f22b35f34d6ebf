WITH reads AS (
    SELECT *, 1 AS read_no FROM @cleaned(@earlier_lines)
    UNION ALL SELECT *, 2 FROM @cleaned(@coerce_types)
)
SELECT read_no, strftime(invoice_date, '%Y-%m') AS sale_month, count(*) AS line_count,
       count(*) FILTER (customer_id = -1) AS guest_lines, sum(amount)::DOUBLE AS revenue
FROM @with_amount(reads)
GROUP BY ALL
