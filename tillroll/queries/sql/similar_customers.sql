-- Every pair at or above the threshold, of which the query may miss a few.
WITH bought AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS products
    FROM (SELECT DISTINCT customer_id, stock_code FROM @purchases
          WHERE is_product AND customer_id <> -1)
    QUALIFY products >= 10
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
       count(*) AS shared_products,
       count(*) / (a.products + b.products - count(*)) AS similarity
FROM bought a JOIN bought b ON a.stock_code = b.stock_code AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.products, b.products
HAVING similarity >= 0.4
