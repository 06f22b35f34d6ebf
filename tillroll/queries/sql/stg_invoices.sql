SELECT * EXCLUDE (is_special_code) FROM @line_features
WHERE customer_id <> -1 AND NOT is_special_code
