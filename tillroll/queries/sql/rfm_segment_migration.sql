WITH lines AS (
    SELECT *, 1 AS snapshot FROM ledger_lines WHERE invoice_date < '2024-01-01'
    UNION ALL SELECT *, 2 FROM ledger_lines WHERE invoice_date < '2025-01-01'
),
segments AS MATERIALIZED @segments_by_snapshot(lines),
moves AS (
    SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment,
           later.rfm_segment AS to_segment,
           count(*) AS customers,
           sum(coalesce(later.monetary, 0) - coalesce(earlier.monetary, 0))::DOUBLE AS change
    FROM (FROM segments WHERE snapshot = 2) later
    LEFT JOIN (FROM segments WHERE snapshot = 1) earlier USING (customer_id)
    GROUP BY ALL
)
SELECT from_segment, to_segment, customers,
       customers / sum(customers) OVER (PARTITION BY from_segment) AS share_of_from,
       change AS monetary_change
FROM moves
