WITH names AS (
    SELECT stock_code,
           upper(trim(regexp_replace(description, '[ \t\n\r\x{00A0}]+', ' ', 'g'), ' ')) AS name,
           count(*) AS lines
    FROM @coerce_types
    WHERE stock_code IS NOT NULL AND unit_price > 0
    GROUP BY ALL
)
SELECT stock_code,
       first(name ORDER BY lines DESC, name) AS canonical_description,
       count(*) AS variants,
       sum(lines)::BIGINT AS line_count,
       max(lines) / sum(lines) AS agreement
FROM names
WHERE NOT regexp_full_match(name, '[0-9]*')
GROUP BY stock_code
