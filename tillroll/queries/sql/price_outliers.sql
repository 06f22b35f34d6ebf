WITH lines AS MATERIALIZED (FROM @purchases WHERE is_product),
medians AS (
    SELECT stock_code, list_sort(list(unit_price))[ceil(count(*) / 2)::BIGINT] AS median_price
    FROM lines
    GROUP BY stock_code
    HAVING count(*) >= 10
)
SELECT invoice_no, stock_code, invoice_date, customer_id, quantity, unit_price, median_price,
       unit_price / median_price AS price_ratio,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM lines JOIN medians USING (stock_code)
WHERE unit_price > 8 * median_price OR 8 * unit_price < median_price
