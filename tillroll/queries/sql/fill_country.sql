SELECT * FROM @with_country(@fill_customer_id)
