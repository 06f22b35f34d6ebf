WITH homes AS (
    SELECT customer_id, first(country ORDER BY invoice_date DESC, country) AS country
    FROM ledger_lines
    WHERE year(invoice_date) < 2227
    GROUP BY customer_id
)
SELECT country, rfm_segment,
       count(*) AS customers,
       avg(recency) AS avg_recency,
       avg(frequency) AS avg_frequency,
       coalesce(sum(monetary), 0)::DOUBLE AS total_monetary,
       total_monetary / nullif(sum(sum(monetary)) OVER (), 0)::DOUBLE AS revenue_share
FROM @exact_segments JOIN homes USING (customer_id)
GROUP BY country, rfm_segment
