WITH records AS (
    SELECT *, '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 8) || '$' AS pattern
    FROM export_records
    WHERE record_text NOT IN (
        '', 'invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country')
),
split AS (
    SELECT file_name, record_no, NOT regexp_matches(record_text || ',', pattern) AS is_malformed,
           CASE WHEN NOT is_malformed THEN [
               nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] END AS fields
    FROM records
)
SELECT file_name, record_no, is_malformed,
       fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description,
       fields[4] AS quantity, fields[5] AS invoice_date, fields[6] AS unit_price,
       fields[7] AS customer_id, fields[8] AS country
FROM split
