WITH merged AS MATERIALIZED @merge_invoice_revisions,
touched AS (
    SELECT invoice_date FROM ledger_lines SEMI JOIN @winning_revisions USING (invoice_no)
    UNION ALL SELECT invoice_date FROM merged WHERE revision_id IS NOT NULL
)
SELECT *, sale_month IN (SELECT strftime(invoice_date, '%Y-%m') FROM touched) AS rewritten
FROM @sales_by_month(merged)
