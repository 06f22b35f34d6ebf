WITH months AS MATERIALIZED (
    SELECT customer_id, date_trunc('month', invoice_date) AS month, sum(amount) AS amount
    FROM @purchases
    WHERE customer_id <> -1
    GROUP BY ALL
),
states AS (
    SELECT month, coalesce(now.amount, earlier.amount) AS amount,
           CASE WHEN now.amount IS NULL THEN 'lapsed'
                WHEN earlier.amount IS NOT NULL THEN 'retained'
                WHEN month = min(month) OVER (PARTITION BY customer_id) THEN 'new'
                ELSE 'regained' END AS state
    FROM months now
    FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM months) earlier
        USING (customer_id, month)
)
SELECT strftime(month, '%Y-%m') AS sale_month,
       count(*) FILTER (state = 'new') AS new_customers,
       count(*) FILTER (state = 'retained') AS retained_customers,
       count(*) FILTER (state = 'regained') AS regained_customers,
       count(*) FILTER (state = 'lapsed') AS lapsed_customers,
       sum(if(state = 'new', amount, 0))::DOUBLE AS new_revenue,
       sum(if(state = 'retained', amount, 0))::DOUBLE AS retained_revenue,
       sum(if(state = 'regained', amount, 0))::DOUBLE AS regained_revenue,
       sum(if(state = 'lapsed', amount, 0))::DOUBLE AS lapsed_revenue
FROM states
WHERE month <= (SELECT max(month) FROM months)
GROUP BY ALL
