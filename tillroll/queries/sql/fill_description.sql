SELECT * FROM @with_description(@coerce_types)
