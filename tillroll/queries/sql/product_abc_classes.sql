WITH products AS (
    SELECT stock_code, sum(amount) AS amount
    FROM @with_amount(ledger_lines)
    WHERE stock_code NOT IN ('DOT', 'POST', 'D')
    GROUP BY stock_code
    HAVING sum(amount) > 0
),
ranked AS (
    SELECT *, row_number() OVER by_revenue AS revenue_rank,
           sum(amount) OVER by_revenue AS through, sum(amount) OVER () AS total
    FROM products
    WINDOW by_revenue AS (ORDER BY amount DESC, stock_code)
)
SELECT stock_code, amount::DOUBLE AS revenue, revenue_rank,
       through::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN through - amount < 0.80 * total THEN 'A'
            WHEN through - amount < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
