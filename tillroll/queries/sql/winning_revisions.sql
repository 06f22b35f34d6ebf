SELECT * FROM invoice_revisions
WHERE change_kind = 'void' OR (
    change_kind = 'replace' AND invoice_date IS NOT NULL AND customer_id IS NOT NULL
    AND country IS NOT NULL AND len(new_lines) > 0)
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY revised_at DESC, revision_id DESC) = 1
