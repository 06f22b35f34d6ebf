WITH messages AS (
    SELECT *, sent_at::DATE AS sent_date,
           count(*) OVER (PARTITION BY sent_at::DATE, line_id) AS copies,
           country IN (SELECT country FROM ledger_lines) IS TRUE AS known_country,
           stock_code IN (SELECT stock_code FROM ledger_lines) IS TRUE AS known_code
    FROM feed_lines
),
days AS (
    SELECT sent_date, count(*) AS rows_tested,
           count(*) - count(invoice_no) AS "invoice_no not_null",
           count(*) - count(stock_code) AS "stock_code not_null",
           count(*) - count(description) AS "description not_null",
           count(*) - count(quantity) AS "quantity not_null",
           count(*) - count(invoice_date) AS "invoice_date not_null",
           count(*) - count(unit_price) AS "unit_price not_null",
           count(*) - count(customer_id) AS "customer_id not_null",
           count(*) - count(country) AS "country not_null",
           count(DISTINCT line_id) FILTER (copies > 1) AS "line_id unique",
           count(DISTINCT country) FILTER (NOT known_country) AS "country accepted_values",
           count(DISTINCT stock_code) FILTER (NOT known_code) AS "stock_code accepted_values"
    FROM messages
    GROUP BY sent_date
)
SELECT sent_date, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS test,
       rows_tested, failures, failures = 0 AS passed
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (sent_date, rows_tested)) INTO NAME name VALUE failures)
