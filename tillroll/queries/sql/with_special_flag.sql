SELECT *, coalesce(stock_code IN ('DOT', 'POST', 'D'), false) AS is_special_code FROM @input
