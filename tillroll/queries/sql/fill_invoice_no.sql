WITH dated AS @with_date(@fill_customer_id)
SELECT * FROM @with_invoice_no(dated)
