WITH tried AS (
    SELECT key, value,
           min(value) OVER (PARTITION BY key ROWS BETWEEN UNBOUNDED PRECEDING
                            AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS guess
    FROM @input
    WHERE key IS NOT NULL AND value IS NOT NULL
),
commonest AS (
    SELECT max(lines) AS lines
    FROM (SELECT key, count(*) AS lines FROM tried GROUP BY key, value HAVING lines > 1)
    GROUP BY key
)
SELECT count(*) AS known_lines, count(guess) AS with_donor,
       avg((guess = value)::INTEGER) AS accuracy,
       (SELECT coalesce(sum(lines), 0) FROM commonest) / nullif(with_donor, 0) AS best_possible
FROM tried
