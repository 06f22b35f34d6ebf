WITH filled AS @with_first_fills(@input),
repaired AS @with_repairs(filled),
described AS @with_description(repaired),
numbered AS @with_invoice_no(described)
SELECT * FROM @with_sales_features(numbered)
