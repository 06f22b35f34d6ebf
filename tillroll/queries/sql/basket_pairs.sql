WITH items AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM @basket_items
),
pairs AS (
    SELECT a.stock_code AS product_a, b.stock_code AS product_b,
           count(*) AS pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL
)
SELECT *, pair_baskets / baskets_a AS confidence_a_to_b,
       pair_baskets / baskets_b AS confidence_b_to_a,
       pair_baskets * (SELECT count(DISTINCT invoice_no) FROM items) / (baskets_a * baskets_b)
           AS lift
FROM pairs
WHERE pair_baskets >= 5
