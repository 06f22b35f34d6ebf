WITH lines AS (
    SELECT *, min(invoice_date) OVER (PARTITION BY customer_id) AS joined
    FROM @purchases
    WHERE customer_id <> -1
),
cells AS (
    SELECT strftime(joined, '%Y-%m') AS cohort_month,
           date_diff('month', joined, invoice_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS active_customers,
           sum(amount) AS amount
    FROM lines
    GROUP BY ALL
)
SELECT cohort_month, months_since,
       max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers,
       active_customers / cohort_size AS retention,
       amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE
           AS cumulative_revenue
FROM cells
