SELECT * FROM @with_repairs(@coerce_types)
