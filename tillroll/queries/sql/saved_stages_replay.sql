WITH messages AS (SELECT DISTINCT * EXCLUDE (sent_at) FROM feed_lines)
SELECT * FROM @cleaned(messages)
