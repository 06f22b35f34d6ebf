SELECT * FROM @coerce_types WHERE invoice_date IS NULL OR invoice_date < '2025-02-01'
