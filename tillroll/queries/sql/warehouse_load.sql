SELECT 'cleaned' AS table_name, count(*) AS num_rows,
       count(DISTINCT customer_id) AS customers, sum(amount)::DOUBLE AS total_amount
FROM @with_amount(ledger_lines)
UNION ALL
SELECT 'rfm', count(*), count(DISTINCT customer_id), sum(monetary::DECIMAL(28, 4))::DOUBLE
FROM @rfm_metrics
