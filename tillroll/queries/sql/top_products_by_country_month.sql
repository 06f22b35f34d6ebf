WITH products AS (
    SELECT country, strftime(invoice_date, '%Y-%m') AS sale_month, stock_code,
           sum(quantity)::BIGINT AS units, sum(amount) AS amount
    FROM @purchases
    WHERE is_product
    GROUP BY ALL
)
SELECT country, sale_month,
       (row_number() OVER (cell ORDER BY amount DESC, stock_code))::INTEGER AS product_rank,
       stock_code, units, amount::DOUBLE AS revenue,
       revenue / nullif(sum(amount) OVER cell, 0)::DOUBLE AS revenue_share
FROM products
WINDOW cell AS (PARTITION BY country, sale_month)
QUALIFY product_rank <= 10
