WITH loads AS (
    SELECT *, false AS is_new FROM @cleaned(@earlier_lines)
    UNION ALL SELECT *, true FROM @cleaned(@coerce_types)
),
counted AS (
    SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
           country, count(*) FILTER (NOT is_new) AS old_copies,
           count(*) FILTER (is_new) AS new_copies
    FROM loads
    GROUP BY ALL
)
SELECT *, CASE 0 WHEN old_copies THEN 'added' WHEN new_copies THEN 'removed' ELSE 'recounted' END
       AS change
FROM counted
WHERE old_copies <> new_copies
