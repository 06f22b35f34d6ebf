SELECT DISTINCT invoice_no, stock_code FROM @purchases
WHERE is_product AND invoice_no <> '2727272727'
