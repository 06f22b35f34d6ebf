WITH staged AS MATERIALIZED @stg_invoices
SELECT coalesce(s.invoice_no, r.invoice_no) AS transaction_id,
       coalesce(s.customer_id, r.customer_id) AS customer_id,
       coalesce(s.country, r.country) AS country,
       coalesce(s.stock_code, r.stock_code) AS stock_code,
       coalesce(s.description, r.description) AS description,
       s.quantity AS original_quantity, r.quantity AS returned_quantity,
       s.sales_amount AS original_amount, r.sales_amount AS return_amount,
       if(s.is_correction <> r.is_correction, 'exact_match', 'no_match') AS match_type,
       if(match_type = 'no_match', 'unmatched_return', 'matched_return') AS transaction_status
FROM (FROM staged WHERE NOT is_correction) s
FULL JOIN (FROM staged WHERE is_correction) r
  ON s.customer_id = r.customer_id AND s.country = r.country AND s.stock_code = r.stock_code
 AND s.sales_amount = abs(r.sales_amount)
