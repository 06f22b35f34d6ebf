WITH days AS (
    SELECT stock_code, invoice_date::DATE AS day, unit_price
    FROM @purchases
    WHERE is_product
    GROUP BY stock_code, day, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, unit_price) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day)
              - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY day) AS run
    FROM days
)
SELECT stock_code, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
       unit_price, count(*) AS trading_days
FROM numbered
GROUP BY stock_code, unit_price, run
