WITH lines AS (
    SELECT sent_at, invoice_date, count(*) - 1 AS resends,
           date_diff('second', invoice_date, sent_at) AS delay
    FROM feed_lines
    GROUP BY line_id, sent_at, invoice_date
)
SELECT sent_at::DATE AS sent_date, count(*) AS line_count, sum(resends)::BIGINT AS resends,
       count(*) FILTER (sent_at > invoice_date + INTERVAL 48 HOUR) AS late_lines,
       count(*) FILTER (invoice_date IS NULL) AS undated_lines,
       list(delay ORDER BY delay)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(delay) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM lines
GROUP BY sent_date
