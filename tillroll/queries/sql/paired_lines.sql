-- Every staged line once, as the "sale" or "refund" of a row.
WITH lines AS MATERIALIZED (
    SELECT *, if(is_correction, abs(sales_amount), sales_amount)::DECIMAL(28, 4) AS value,
           row_number() OVER (ORDER BY invoice_date, invoice_no, customer_id, country, quantity,
                                       unit_price, description) AS id
    FROM @stg_invoices
),
first_turns AS (
    SELECT *, row_number() OVER (
        PARTITION BY is_correction, customer_id, country, stock_code, value ORDER BY id) AS turn
    FROM lines
),
exact AS MATERIALIZED (
    SELECT s.id AS sale_id, r.id AS refund_id, 'exact_match' AS match_type
    FROM first_turns s JOIN first_turns r USING (customer_id, country, stock_code, value, turn)
    WHERE r.is_correction AND NOT s.is_correction
),
second_turns AS (
    SELECT *, row_number() OVER (PARTITION BY is_correction, stock_code, value ORDER BY id) AS turn
    FROM lines
    WHERE id NOT IN (SELECT unnest([sale_id, refund_id]) FROM exact)
),
pairs AS MATERIALIZED (
    FROM exact
    UNION ALL
    SELECT s.id, r.id, 'item_match'
    FROM second_turns s JOIN second_turns r USING (stock_code, value, turn)
    WHERE r.is_correction AND NOT s.is_correction
)
SELECT s AS sale, r AS refund, match_type, 'matched_return' AS transaction_status
FROM pairs JOIN lines s ON s.id = sale_id JOIN lines r ON r.id = refund_id
UNION ALL
SELECT if(is_correction, NULL, l), if(is_correction, l, NULL), 'no_match',
       if(is_correction, 'orphan_return', 'valid_sale')
FROM lines l
WHERE id NOT IN (SELECT unnest([sale_id, refund_id]) FROM pairs)
