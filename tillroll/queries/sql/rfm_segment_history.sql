WITH months AS (
    SELECT DISTINCT date_trunc('month', invoice_date)::DATE AS snapshot
    FROM ledger_lines
    WHERE year(invoice_date) < 2227
),
lines AS (FROM ledger_lines JOIN months ON date_trunc('month', invoice_date) <= snapshot),
changes AS (
    SELECT customer_id, snapshot AS valid_from, rfm_segment
    FROM @segments_by_snapshot(lines)
    QUALIFY rfm_segment IS DISTINCT FROM
        lag(rfm_segment) OVER (PARTITION BY customer_id ORDER BY snapshot)
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       rfm_segment, valid_to IS NULL AS is_current
FROM changes
