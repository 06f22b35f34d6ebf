SELECT * REPLACE (
    coalesce(country, min(country) OVER (PARTITION BY customer_id), 'Unknown') AS country)
FROM @input
