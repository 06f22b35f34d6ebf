WITH winners AS MATERIALIZED @winning_revisions
SELECT *, NULL::BIGINT AS revision_id FROM ledger_lines ANTI JOIN winners USING (invoice_no)
UNION ALL
SELECT invoice_no, line.stock_code, line.description, line.quantity, invoice_date, line.unit_price,
       customer_id, country, revision_id
FROM (SELECT *, unnest(new_lines) AS line FROM winners WHERE change_kind = 'replace')
