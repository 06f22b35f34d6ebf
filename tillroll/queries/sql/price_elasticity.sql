SELECT stock_code,
       count(*) AS observations,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
       regr_r2(ln(quantity), ln(unit_price)) AS r_squared
FROM @purchases
WHERE is_product AND customer_id <> -1
GROUP BY stock_code
HAVING count(*) >= 30 AND count(DISTINCT unit_price) >= 3 AND count(DISTINCT quantity) >= 2
