SELECT * REPLACE (coalesce(
    unit_price,
    CASE WHEN description IS NOT NULL THEN min(unit_price) OVER (PARTITION BY description) END,
    0.0) AS unit_price)
FROM @input
