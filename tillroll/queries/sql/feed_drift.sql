WITH lines AS (
    SELECT NULL::DATE AS week_start, * FROM ledger_lines
    UNION ALL BY NAME
    SELECT DISTINCT date_trunc('week', invoice_date)::DATE AS week_start, * FROM feed_lines
),
bands AS (
    SELECT week_start,
           unnest(['country', 'hour', 'quantity', 'unit_price']) AS feature,
           unnest([country, hour(invoice_date)::VARCHAR] || [
               if(x = 0, 'zero', sign(x) || ' ' || floor(ln(nullif(abs(x), 0)) / ln(2)))
               FOR x IN [quantity, unit_price]
           ]) AS band
    FROM lines
    WHERE year(invoice_date) < 2227
),
shares AS MATERIALIZED (
    SELECT week_start, feature, band, count(*) AS lines,
           count(*) / sum(count(*)) OVER (PARTITION BY week_start, feature) AS share
    FROM bands
    WHERE band IS NOT NULL
    GROUP BY week_start, feature, band
)
SELECT fed.week_start, feature, sum(fed.lines)::BIGINT AS line_count,
       1 - sum(least(fed.share, coalesce(booked.share, 0))) AS drift,
       sum(if(booked.share IS NULL, fed.share, 0)) AS unseen_share
FROM (FROM shares WHERE week_start IS NOT NULL) fed
LEFT JOIN (FROM shares WHERE week_start IS NULL) booked USING (feature, band)
GROUP BY ALL
