WITH described AS (
    SELECT DISTINCT * EXCLUDE (sent_at) REPLACE (
        coalesce(f.customer_id, -1) AS customer_id,
        coalesce(f.country, (
            SELECT min(h.country) FROM ledger_lines h
            WHERE h.customer_id = f.customer_id AND h.customer_id <> -1 AND h.country <> 'Unknown'
        ), 'Unknown') AS country,
        coalesce(f.description, (
            SELECT min(h.description) FROM ledger_lines h
            WHERE h.stock_code = f.stock_code AND h.description <> 'Unknown'
        ), 'Unknown') AS description)
    FROM feed_lines f
)
SELECT * REPLACE (coalesce(d.unit_price, (
    SELECT min(h.unit_price) FROM ledger_lines h
    WHERE h.description = d.description AND h.description <> 'Unknown' AND h.unit_price > 0
), 0.0) AS unit_price)
FROM described d
