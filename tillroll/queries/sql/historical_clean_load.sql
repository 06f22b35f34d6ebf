SELECT * FROM @cleaned(@coerce_types)
