WITH RECURSIVE lines AS (
    FROM @with_amount(ledger_lines) WHERE stock_code NOT IN ('DOT', 'POST', 'D')
),
names AS (
    SELECT DISTINCT stock_code, description
    FROM lines
    WHERE description <> 'Unknown' AND trim(description, ' ') <> ''
),
links AS (
    SELECT DISTINCT a.stock_code AS relative, b.stock_code AS further
    FROM names a JOIN names b USING (description)
),
reached (stock_code, relative) AS (
    SELECT DISTINCT stock_code, stock_code FROM lines
    UNION
    SELECT stock_code, further FROM reached JOIN links USING (relative)
),
members AS (SELECT stock_code, min(relative) AS family_code FROM reached GROUP BY stock_code),
families AS (
    SELECT family_code, count(DISTINCT stock_code) AS family_size,
           sum(amount)::DOUBLE AS family_revenue
    FROM members JOIN lines USING (stock_code)
    GROUP BY family_code
)
SELECT * FROM members JOIN families USING (family_code)
