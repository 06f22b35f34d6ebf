WITH fed AS MATERIALIZED @bookable_feed,
lines AS (FROM ledger_lines UNION ALL FROM fed)
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM fed) THEN 'unchanged'
               WHEN customer_id IN (SELECT customer_id FROM ledger_lines) THEN 'updated'
               ELSE 'inserted' END AS row_state
FROM @totals_by_customer(lines)
