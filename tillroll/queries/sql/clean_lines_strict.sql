WITH filled AS @with_first_fills(@coerce_types),
repaired AS @with_repairs(filled),
numbered AS (
    SELECT * EXCLUDE (is_special_code) REPLACE (coalesce(
        invoice_no,
        CASE WHEN invoice_date <> TIMESTAMP '2227-01-01'
             THEN min(invoice_no) OVER (PARTITION BY invoice_date, customer_id) END,
        '2727272727') AS invoice_no)
    FROM @with_description(repaired)
),
reflagged AS @with_special_flag(numbered)
SELECT * FROM @with_sales_features(reflagged)
