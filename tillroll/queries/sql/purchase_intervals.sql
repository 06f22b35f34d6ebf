WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap,
           max(day) OVER () AS today
    FROM @purchase_days
)
SELECT customer_id,
       count(*) AS purchase_days,
       avg(gap) AS mean_gap,
       median(gap)::DOUBLE AS median_gap,
       max(gap)::INTEGER AS max_gap,
       (max(today) - max(day))::INTEGER AS days_silent,
       days_silent > 2 * median_gap AS is_overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2
