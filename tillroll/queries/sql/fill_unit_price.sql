SELECT * FROM @with_price(@coerce_types)
