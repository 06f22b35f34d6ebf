WITH tests (model, column_name, kinds) AS (
    VALUES ('products_mart', 'stock_code', ['not_null']),
           ('customers_mart', 'customer_id', ['not_null', 'unique']),
           ('invoices_mart', 'invoice_no', ['not_null']),
           ('daily_sales', 'sale_date', ['not_null', 'unique']),
           ('monthly_sales', 'sale_month', ['not_null', 'unique']),
           ('sales_region', 'country', ['not_null', 'unique']),
           ('returns_analysis', 'transaction_id', ['not_null']),
           ('clean_sales', 'is_return_processed', ['accepted_values'])
),
cells (model, value) AS (
    SELECT 'products_mart', stock_code FROM @products_mart
    UNION ALL SELECT 'customers_mart', customer_id::VARCHAR FROM @totals_by_customer(ledger_lines)
    UNION ALL SELECT 'invoices_mart', invoice_no FROM @invoices_mart
    UNION ALL SELECT 'daily_sales', sale_date::VARCHAR FROM @daily_sales
    UNION ALL SELECT 'monthly_sales', sale_month FROM @monthly_sales
    UNION ALL SELECT 'sales_region', country FROM @sales_region
    UNION ALL SELECT 'returns_analysis', transaction_id FROM @returns_analysis
    UNION ALL SELECT 'clean_sales', is_return_processed::VARCHAR FROM @clean_sales
)
SELECT model, column_name, test,
       coalesce(sum(copies), 0)::BIGINT AS rows_tested,
       CASE test WHEN 'not_null' THEN coalesce(sum(copies) FILTER (value IS NULL), 0)
                 WHEN 'unique' THEN count(value) FILTER (copies > 1)
                 ELSE count(value) FILTER (value NOT IN ('true', 'false')) END::BIGINT AS failures,
       failures = 0 AS passed
FROM (SELECT *, unnest(kinds) AS test FROM tests)
LEFT JOIN (SELECT *, count(*) AS copies FROM cells GROUP BY ALL) USING (model)
GROUP BY model, column_name, test
