SELECT * REPLACE (coalesce(
    description,
    CASE WHEN stock_code IS NOT NULL THEN min(description) OVER (PARTITION BY stock_code) END,
    'Unknown') AS description)
FROM @input
