SELECT description, count(*) AS line_count, extracted_code, is_coded_as
FROM @with_problem_flags(raw_lines)
WHERE is_problem
GROUP BY ALL
