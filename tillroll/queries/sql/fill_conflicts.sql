WITH lines AS MATERIALIZED @coerce_types,
lookups (filled_column, key_value, value) AS (
    SELECT 'customer_id', invoice_no, customer_id::VARCHAR FROM lines
    UNION ALL SELECT 'invoice_date', invoice_no, invoice_date::VARCHAR FROM lines
    UNION ALL SELECT 'country', customer_id::VARCHAR, country FROM lines
    UNION ALL SELECT 'unit_price', description, if(unit_price = 0, 0, unit_price)::VARCHAR FROM lines
    UNION ALL SELECT 'description', stock_code, description FROM lines
)
SELECT filled_column, key_value,
       count(DISTINCT value) AS candidates,
       count(value) AS donor_lines,
       count(*) - count(value) AS lines_to_fill
FROM lookups
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING candidates >= 2 AND lines_to_fill >= 1
