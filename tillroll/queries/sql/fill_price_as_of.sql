WITH lines AS MATERIALIZED @coerce_types,
offers AS (
    SELECT stock_code, invoice_date, min(unit_price) AS price
    FROM lines
    WHERE unit_price > 0 AND invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT l.* REPLACE (coalesce(l.unit_price, o.price, 0.0) AS unit_price),
       CASE WHEN l.unit_price IS NOT NULL THEN 'own'
            WHEN o.price IS NOT NULL THEN 'as_of'
            ELSE 'default' END AS price_source
FROM lines l
ASOF LEFT JOIN offers o ON l.stock_code = o.stock_code AND l.invoice_date >= o.invoice_date
