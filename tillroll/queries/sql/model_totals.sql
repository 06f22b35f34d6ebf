SELECT 'stg_invoices' AS model, count(*) AS num_rows,
       coalesce(sum(quantity), 0)::BIGINT AS control_total FROM @stg_invoices
UNION ALL SELECT 'returns_analysis', count(*),
       coalesce(sum(returned_quantity), 0)::BIGINT FROM @returns_analysis
UNION ALL SELECT 'clean_sales', count(*),
       coalesce(sum(quantity), 0)::BIGINT FROM @clean_sales
UNION ALL SELECT 'sales_region', count(*),
       coalesce(sum(total_invoices), 0)::BIGINT FROM @sales_region
UNION ALL SELECT 'products_mart', count(*),
       coalesce(sum(total_orders), 0)::BIGINT FROM @products_mart
UNION ALL SELECT 'customers_mart', count(*),
       coalesce(sum(total_orders), 0)::BIGINT FROM @totals_by_customer(ledger_lines)
UNION ALL SELECT 'invoices_mart', count(*),
       coalesce(sum(unique_items), 0)::BIGINT FROM @invoices_mart
UNION ALL SELECT 'daily_sales', count(*),
       coalesce(sum(unique_customers), 0)::BIGINT FROM @daily_sales
UNION ALL SELECT 'monthly_sales', count(*),
       coalesce(sum(unique_customers), 0)::BIGINT FROM @monthly_sales
