WITH series AS MATERIALIZED (SELECT country, sale_date, revenue FROM @daily_revenue_trend),
compared AS (
    SELECT day.*, past.revenue AS past_revenue,
           median(past.revenue) OVER (PARTITION BY day.country, day.sale_date) AS usual_revenue
    FROM series day
    JOIN series past
      ON past.country = day.country
     AND day.sale_date - past.sale_date IN (7, 14, 21, 28, 35, 42, 49, 56)
)
SELECT country, sale_date, revenue, usual_revenue,
       (revenue - usual_revenue) / nullif(median(abs(past_revenue - usual_revenue)), 0) AS deviation
FROM compared
GROUP BY country, sale_date, revenue, usual_revenue
HAVING count(*) = 8 AND abs(deviation) > 6
