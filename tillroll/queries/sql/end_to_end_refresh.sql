-- The cleaned lines take the place of the ledger. Their special-code flag predates the repair, so
-- the models that depend on staging get the lines with that flag applied and the code disarmed.
WITH stored AS MATERIALIZED @historical_clean_load,
plain AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
           country, is_special_code
    FROM stored
),
staged_models (model) AS (
    VALUES ('stg_invoices'), ('returns_analysis'), ('clean_sales'), ('sales_region')
)
SELECT 'cleaned' AS table_name, count(*) AS num_rows,
       coalesce(sum(quantity), 0)::BIGINT AS control_total
FROM stored
UNION ALL (
    WITH ledger_lines AS (SELECT * EXCLUDE (is_special_code) FROM plain)
    SELECT 'rfm', count(*), coalesce(sum(frequency), 0)::BIGINT FROM @rfm_metrics
    UNION ALL
    FROM @model_totals WHERE model NOT IN (FROM staged_models)
)
UNION ALL (
    WITH ledger_lines AS (
        SELECT * EXCLUDE (is_special_code) REPLACE ('#' || stock_code AS stock_code)
        FROM plain
        WHERE NOT is_special_code
    )
    FROM @model_totals WHERE model IN (FROM staged_models)
)
