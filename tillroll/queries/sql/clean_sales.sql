SELECT s.* EXCLUDE (is_correction), true AS is_return_processed, transaction_status
FROM @stg_invoices s
JOIN @returns_analysis ON transaction_id = invoice_no
WHERE NOT is_correction AND transaction_status = 'matched_return'
