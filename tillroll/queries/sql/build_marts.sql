SELECT model,
       if(model = 'stg_invoices', 'view', 'table') AS materialized,
       CASE model WHEN 'stg_invoices' THEN 'clean' WHEN 'invoices_mart' THEN 'analytics'
                  ELSE 'core' END AS tag,
       num_rows, control_total
FROM @model_totals
