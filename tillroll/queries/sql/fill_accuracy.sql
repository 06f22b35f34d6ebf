WITH lines AS MATERIALIZED @coerce_types,
customers (key, value) AS (SELECT invoice_no, customer_id FROM lines),
countries (key, value) AS (SELECT customer_id, country FROM @fill_customer_id),
dates (key, value) AS (SELECT invoice_no, invoice_date FROM lines),
prices (key, value) AS (SELECT description, unit_price FROM lines),
names (key, value) AS (SELECT stock_code, description FROM lines)
SELECT 'customer_id' AS filled_column, 'invoice_no' AS key_column, * FROM @left_out_trial(customers)
UNION ALL SELECT 'country', 'customer_id', * FROM @left_out_trial(countries)
UNION ALL SELECT 'invoice_date', 'invoice_no', * FROM @left_out_trial(dates)
UNION ALL SELECT 'unit_price', 'description', * FROM @left_out_trial(prices)
UNION ALL SELECT 'description', 'stock_code', * FROM @left_out_trial(names)
