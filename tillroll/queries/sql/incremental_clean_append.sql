WITH typed AS MATERIALIZED @coerce_types,
first_batch AS (SELECT * FROM typed WHERE invoice_date < '2025-01-01'),
second_batch AS (
    SELECT * FROM typed WHERE invoice_date >= '2025-01-01' AND invoice_date < '2025-02-01'
),
third_batch AS (SELECT * FROM typed WHERE invoice_date >= '2025-02-01')
SELECT *, 1 AS run_no FROM @cleaned(first_batch)
UNION ALL SELECT *, 2 FROM @cleaned(second_batch)
UNION ALL SELECT *, 3 FROM @cleaned(third_batch)
