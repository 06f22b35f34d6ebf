WITH years AS MATERIALIZED (
    SELECT country, stock_code, year(invoice_date) AS year,
           sum(amount) AS revenue, sum(quantity) AS units
    FROM @purchases
    WHERE is_product
    GROUP BY ALL
),
products AS (
    -- Going through text rounds the double by its shortest decimal form.
    SELECT country, earlier.revenue AS old, later.revenue AS new,
           (old::DOUBLE / earlier.units * (later.units - earlier.units))::VARCHAR::DECIMAL(28, 4)
               AS volume
    FROM (FROM years WHERE year = 2023) earlier
    FULL JOIN (FROM years WHERE year = 2024) later USING (country, stock_code)
)
SELECT country,
       coalesce(sum(old), 0)::DOUBLE AS revenue_before,
       coalesce(sum(new - old - volume), 0)::DOUBLE AS price_effect,
       coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
       coalesce(sum(new) FILTER (old IS NULL), 0)::DOUBLE AS new_products,
       coalesce(-sum(old) FILTER (new IS NULL), 0)::DOUBLE AS discontinued_products,
       coalesce(sum(new), 0)::DOUBLE AS revenue_after
FROM products
GROUP BY country
