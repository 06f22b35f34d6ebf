WITH lines AS (SELECT *, 1 AS snapshot FROM ledger_lines WHERE invoice_date < '2024-10-01'),
later AS (
    SELECT customer_id, sum(amount) AS spend
    FROM @purchases
    WHERE invoice_date >= '2024-10-01' AND invoice_date < '2025-01-01'
    GROUP BY customer_id
)
SELECT rfm_segment, count(*) AS customers, count(spend) / count(*) AS repurchase_rate,
       coalesce(sum(spend), 0)::DOUBLE AS later_revenue,
       later_revenue / customers AS revenue_per_customer
FROM @segments_by_snapshot(lines) LEFT JOIN later USING (customer_id)
GROUP BY rfm_segment
