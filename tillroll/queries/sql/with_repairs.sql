WITH flagged AS MATERIALIZED (SELECT * FROM @with_problem_flags(@input)),
valid AS (
    SELECT stock_code, min(description) AS description
    FROM flagged
    WHERE NOT regexp_full_match(description, '[0-9]+')
    GROUP BY stock_code
)
SELECT * EXCLUDE (is_problem, extracted_code, is_coded_as) FROM flagged WHERE NOT is_problem
UNION ALL
SELECT f.* EXCLUDE (is_problem, extracted_code, is_coded_as) REPLACE (
    v.stock_code AS stock_code, CASE WHEN NOT f.is_coded_as THEN v.description END AS description)
FROM flagged f
JOIN valid v ON v.stock_code = f.extracted_code
WHERE f.is_problem
