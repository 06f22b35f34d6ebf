SELECT * FROM @with_customer(@coerce_types)
