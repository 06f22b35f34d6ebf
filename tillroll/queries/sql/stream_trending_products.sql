WITH lines AS (
    SELECT *, invoice_date::DATE - unnest(range(7))::INTEGER AS window_start
    FROM (SELECT DISTINCT * FROM feed_lines)
    WHERE stock_code NOT IN ('DOT', 'POST', 'D') AND invoice_date IS NOT NULL AND quantity > 0
      AND NOT starts_with(coalesce(invoice_no, ''), 'C')
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, stock_code))
           ::INTEGER AS product_rank,
       stock_code, sum(quantity)::BIGINT AS units, count(*) AS line_count
FROM lines
GROUP BY window_start, stock_code
QUALIFY product_rank <= 10
