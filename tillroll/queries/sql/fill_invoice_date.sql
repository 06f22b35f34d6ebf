SELECT * FROM @with_date(@coerce_types)
