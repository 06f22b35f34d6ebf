SELECT raw.* FROM @parsed_raw_lines WHERE invoice_date > TIMESTAMP '2024-12-31 23:59:59'
