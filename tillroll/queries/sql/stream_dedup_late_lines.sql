SELECT DISTINCT *, CASE WHEN invoice_date IS NULL THEN 'undated'
                        WHEN sent_at > invoice_date + INTERVAL 48 HOURS THEN 'late'
                        ELSE 'on_time' END AS timeliness
FROM feed_lines
