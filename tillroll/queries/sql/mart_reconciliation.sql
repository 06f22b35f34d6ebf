WITH stored (model, units, revenue) AS (
    SELECT 'products_mart', total_quantity_sold, total_revenue FROM @products_mart
    UNION ALL SELECT 'customers_mart', total_items_purchased, total_spent
        FROM @totals_by_customer(ledger_lines)
    UNION ALL SELECT 'invoices_mart', total_items, invoice_total FROM @invoices_mart
    UNION ALL SELECT 'daily_sales', items_sold, daily_revenue FROM @daily_sales
    UNION ALL SELECT 'monthly_sales', items_sold, monthly_revenue FROM @monthly_sales
),
source (model, units, revenue) AS (
    SELECT unnest(['customers_mart', 'invoices_mart', 'daily_sales', 'monthly_sales']),
           sum(quantity), sum(amount)
    FROM @with_amount(ledger_lines)
    UNION ALL
    SELECT 'products_mart', sum(quantity), sum(amount)
    FROM @with_amount(ledger_lines)
    WHERE stock_code IS NOT NULL
)
SELECT model,
       coalesce(source.units, 0)::BIGINT AS source_units,
       coalesce(sum(stored.units), 0)::BIGINT AS model_units,
       coalesce(source.revenue, 0)::DOUBLE AS source_revenue,
       coalesce(fsum(stored.revenue), 0) AS model_revenue,
       source_units = model_units
           AND abs(source_revenue - model_revenue) <= 1e-12 * abs(source_revenue) AS agrees
FROM source LEFT JOIN stored USING (model)
GROUP BY model, source.units, source.revenue
