SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM @purchases WHERE customer_id <> -1
