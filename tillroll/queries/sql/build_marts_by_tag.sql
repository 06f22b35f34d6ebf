SELECT model, model <> 'stg_invoices' AS rebuilt, num_rows, control_total
FROM @model_totals
WHERE model <> 'invoices_mart'
UNION ALL
SELECT 'invoices_mart', false, count(*), coalesce(sum(unique_items), 0)::BIGINT
FROM @invoices_mart
WHERE invoice_date < '2024-12-01'
