WITH RECURSIVE items AS MATERIALIZED @basket_items,
total AS (SELECT count(DISTINCT invoice_no) AS baskets FROM items),
holdings (invoice_no, codes) AS (
    SELECT invoice_no, [stock_code] FROM items
    UNION ALL
    SELECT invoice_no, list_append(codes, stock_code)
    FROM holdings JOIN items USING (invoice_no)
    WHERE stock_code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code)
        >= (SELECT greatest(10, 0.002 * baskets) FROM total)
)
SELECT array_to_string(codes, '|') AS itemset, len(codes)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (SELECT baskets FROM total) AS support
FROM holdings
WHERE len(codes) >= 2
GROUP BY codes
