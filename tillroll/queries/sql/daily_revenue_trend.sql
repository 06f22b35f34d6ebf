WITH days AS (
    SELECT country, invoice_date::DATE AS sale_date, sum(amount) AS amount
    FROM @with_amount(ledger_lines)
    WHERE year(invoice_date) < 2227
    GROUP BY ALL
),
calendar AS (
    SELECT country,
           unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM days
    GROUP BY country
),
series AS (
    SELECT country, sale_date, coalesce(amount, 0) AS amount
    FROM calendar LEFT JOIN days USING (country, sale_date)
)
SELECT s.country, s.sale_date, s.amount::DOUBLE AS revenue,
       avg(s.amount) OVER (PARTITION BY s.country ORDER BY s.sale_date ROWS 6 PRECEDING)
           AS avg_7_days,
       (sum(s.amount) OVER (PARTITION BY s.country, year(s.sale_date) ORDER BY s.sale_date))::DOUBLE
           AS year_to_date,
       earlier.amount::DOUBLE AS revenue_year_ago
FROM series s
LEFT JOIN series earlier ON earlier.country = s.country AND earlier.sale_date = s.sale_date - 364
