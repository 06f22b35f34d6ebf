WITH sold AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY day) AS day_no
    FROM (SELECT DISTINCT stock_code, invoice_date::DATE AS day FROM @purchases WHERE is_product)
)
SELECT stock_code, day AS last_sold, lead(day) OVER product AS next_sold,
       coalesce(lead(day_no) OVER product, max(day_no) OVER () + 1) - day_no - 1 AS silent_days,
       silent_days * count(*) OVER product / (day_no - min(day_no) OVER product + 1) AS missed_days
FROM sold
WINDOW product AS (PARTITION BY stock_code ORDER BY day)
QUALIFY count(*) OVER product >= 10 AND missed_days >= 7
