WITH lines AS MATERIALIZED @parsed_raw_lines,
cells (column_name, value, is_parsed) AS (
    SELECT 'invoice_no', raw.invoice_no, true FROM lines
    UNION ALL SELECT 'stock_code', raw.stock_code, true FROM lines
    UNION ALL SELECT 'description', raw.description, true FROM lines
    UNION ALL SELECT 'quantity', raw.quantity, quantity IS NOT NULL FROM lines
    UNION ALL SELECT 'invoice_date', raw.invoice_date, invoice_date IS NOT NULL FROM lines
    UNION ALL SELECT 'unit_price', raw.unit_price, unit_price IS NOT NULL FROM lines
    UNION ALL SELECT 'customer_id', raw.customer_id, customer_id IS NOT NULL FROM lines
    UNION ALL SELECT 'country', raw.country, true FROM lines
),
counted AS (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS copies FROM cells)
SELECT column_name,
       count(is_parsed) AS row_count,
       count(is_parsed) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(value) FILTER (NOT is_parsed) AS unparsable_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) AS top_value,
       coalesce(max(copies), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_lines)) LEFT JOIN counted USING (column_name)
GROUP BY column_name
