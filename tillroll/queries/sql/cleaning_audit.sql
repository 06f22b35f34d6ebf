WITH typed AS MATERIALIZED @coerce_types,
filled AS MATERIALIZED @with_first_fills(typed),
repaired AS MATERIALIZED @with_repairs(filled),
anchors AS (
    SELECT invoice_no AS anchor, invoice_date, customer_id
    FROM repaired
    WHERE invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_date, customer_id) = 1
),
outputs (step_no, had_gap, has_donor) AS (
    SELECT 1, customer_id IS NULL,
           invoice_no IS NOT NULL AND count(customer_id) OVER (PARTITION BY invoice_no) > 0
    FROM typed
    UNION ALL
    SELECT 2, country IS NULL, count(country) OVER (PARTITION BY customer_id) > 0
    FROM @with_customer(typed)
    UNION ALL
    SELECT 3, invoice_date IS NULL,
           invoice_no IS NOT NULL AND count(invoice_date) OVER (PARTITION BY invoice_no) > 0
    FROM typed
    UNION ALL
    SELECT 4, unit_price IS NULL,
           description IS NOT NULL AND count(unit_price) OVER (PARTITION BY description) > 0
    FROM typed
    UNION ALL
    SELECT 5, is_problem, true
    FROM @with_problem_flags(typed)
    WHERE NOT is_problem OR extracted_code IN (
        SELECT stock_code FROM typed WHERE NOT regexp_full_match(description, '[0-9]+'))
    UNION ALL
    SELECT 6, description IS NULL,
           stock_code IS NOT NULL AND count(description) OVER (PARTITION BY stock_code) > 0
    FROM repaired
    UNION ALL
    SELECT 7, invoice_no IS NULL, anchor IS NOT NULL
    FROM repaired LEFT JOIN anchors USING (invoice_date, customer_id)
),
steps (step_no, step) AS (
    VALUES (1, 'fill_customer_id'), (2, 'fill_country'), (3, 'fill_invoice_date'),
           (4, 'fill_unit_price'), (5, 'repair_descriptions'), (6, 'fill_description'),
           (7, 'fill_invoice_no')
)
SELECT step_no, step,
       if(step_no <= 5, (SELECT count(*) FROM typed), (SELECT count(*) FROM repaired)) AS rows_in,
       count(had_gap) AS rows_out,
       count(*) FILTER (had_gap AND has_donor) AS from_donor,
       count(*) FILTER (had_gap AND NOT has_donor) AS defaulted
FROM steps LEFT JOIN outputs USING (step_no)
GROUP BY step_no, step
