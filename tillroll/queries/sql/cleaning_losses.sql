WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_no FROM @with_amount(@coerce_types)
),
repaired AS MATERIALIZED @with_repairs(lines),
dropped AS (
    SELECT * FROM lines ANTI JOIN repaired USING (line_no)
    WHERE stock_code IS NOT NULL AND unit_price > 0
),
survivors AS (
    SELECT stock_code, count(*) FILTER (unit_price > 0) AS priced FROM repaired GROUP BY stock_code
),
commonest AS (
    SELECT stock_code, description AS commonest_dropped
    FROM dropped
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT stock_code, coalesce(priced, 0) AS kept_lines, count(*) AS dropped_lines,
       coalesce(sum(amount), 0)::DOUBLE AS dropped_revenue,
       commonest_dropped, priced IS NULL AS is_wiped_out
FROM dropped LEFT JOIN commonest USING (stock_code) LEFT JOIN survivors USING (stock_code)
GROUP BY stock_code, priced, commonest_dropped
