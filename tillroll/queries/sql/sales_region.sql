SELECT country, count(*) AS total_invoices FROM @clean_sales GROUP BY country
