SELECT * EXCLUDE (raw) FROM @parsed_raw_lines
