WITH merged AS MATERIALIZED @with_amount(@merge_invoice_revisions),
lines AS (
    SELECT *, 'booked' AS side FROM @with_amount(ledger_lines)
    UNION ALL BY NAME
    SELECT *, if(revision_id IS NULL, 'kept', 'added') AS side FROM merged
),
months AS (
    SELECT strftime(invoice_date, '%Y-%m') AS sale_month,
           count(*) FILTER (side = 'booked') - count(*) FILTER (side = 'kept') AS lines_removed,
           count(*) FILTER (side = 'added') AS lines_added,
           coalesce(sum(amount) FILTER (side = 'booked'), 0) AS old,
           coalesce(sum(amount) FILTER (side <> 'booked'), 0) AS new
    FROM lines
    GROUP BY sale_month
)
SELECT sale_month, lines_removed, lines_added,
       old::DOUBLE AS revenue_before, new::DOUBLE AS revenue_after,
       (new - old)::DOUBLE / nullif(abs(old), 0)::DOUBLE AS relative_change
FROM months
WHERE lines_removed + lines_added > 0
