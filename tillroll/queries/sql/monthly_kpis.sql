WITH months AS MATERIALIZED (
    SELECT date_trunc('month', invoice_date) AS month,
           count(DISTINCT invoice_no) FILTER (is_sale) AS orders_count,
           coalesce(sum(amount), 0)::DOUBLE AS net,
           coalesce(sum(amount) FILTER (is_sale), 0)::DOUBLE AS gross,
           coalesce(-sum(amount) FILTER (NOT is_sale), 0)::DOUBLE AS refunded,
           coalesce(sum(amount) FILTER (is_sale AND customer_id = -1), 0)::DOUBLE AS of_guests
    FROM (SELECT *, NOT starts_with(invoice_no, 'C') AS is_sale FROM @with_amount(ledger_lines))
    WHERE year(invoice_date) < 2227
    GROUP BY month
)
SELECT strftime(own.month, '%Y-%m') AS sale_month, own.orders_count, own.net AS net_revenue,
       own.gross / nullif(own.orders_count, 0) AS avg_order_value,
       own.refunded / nullif(own.gross, 0) AS refund_share,
       own.of_guests / nullif(own.gross, 0) AS guest_share,
       (own.net - month_ago.net) / nullif(abs(month_ago.net), 0) AS growth_on_month,
       (own.net - year_ago.net) / nullif(abs(year_ago.net), 0) AS growth_on_year
FROM months own
LEFT JOIN months month_ago ON month_ago.month = own.month - INTERVAL 1 MONTH
LEFT JOIN months year_ago ON year_ago.month = own.month - INTERVAL 1 YEAR
