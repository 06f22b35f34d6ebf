WITH visits AS (SELECT *, min(day) OVER (PARTITION BY customer_id) AS joined FROM @purchase_days),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sale_date
    FROM visits
)
SELECT sale_date,
       count(DISTINCT customer_id) FILTER (joined = sale_date) AS new_customers,
       count(DISTINCT customer_id) FILTER (sale_date - day < 7) AS active_7,
       count(DISTINCT customer_id) FILTER (sale_date - day < 30) AS active_30,
       count(DISTINCT customer_id) AS active_90
FROM calendar LEFT JOIN visits ON day BETWEEN sale_date - 89 AND sale_date
GROUP BY sale_date
