SELECT *,
       coalesce(starts_with(invoice_no, 'C'), false) AS is_correction,
       invoice_date::DATE AS sales_date,
       strftime(invoice_date, '%H:%M:%S') AS sales_time,
       quantity * unit_price AS sales_amount,
       month(invoice_date)::INTEGER AS sales_month,
       (dayofweek(invoice_date) + 1)::INTEGER AS sales_day_of_week
FROM @input
