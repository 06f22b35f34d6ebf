-- Typed raw lines, with the original row as "raw".
WITH trimmed AS (
    SELECT r AS raw,
           trim(quantity, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS q,
           trim(unit_price, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS p,
           trim(customer_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS c,
           try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS d
    FROM raw_lines r
)
SELECT raw.invoice_no, raw.stock_code, raw.description,
       CASE WHEN regexp_full_match(q, '[+-]?\.[0-9]*') THEN 0
            WHEN regexp_full_match(q, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN try_cast(split_part(q, '.', 1) AS INTEGER) END AS quantity,
       CASE WHEN strftime(d, '%Y-%m-%d %H:%M:%S') = raw.invoice_date AND year(d) BETWEEN 1 AND 9999
            THEN d END AS invoice_date,
       CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(p AS DOUBLE))
            THEN try_cast(p AS DOUBLE) END AS unit_price,
       CASE WHEN regexp_full_match(c, '[+-]?\.[0-9]*') THEN 0
            WHEN regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]*)?')
            THEN try_cast(split_part(c, '.', 1) AS BIGINT) END AS customer_id,
       raw.country, raw
FROM trimmed
