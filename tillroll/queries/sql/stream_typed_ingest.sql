WITH flagged AS @with_special_flag(@parsed_raw_lines)
SELECT * EXCLUDE (raw),
       concat_ws(',',
           if(raw.quantity IS NOT NULL AND quantity IS NULL, 'quantity', NULL),
           if(raw.invoice_date IS NOT NULL AND invoice_date IS NULL, 'invoice_date', NULL),
           if(raw.unit_price IS NOT NULL AND unit_price IS NULL, 'unit_price', NULL),
           if(raw.customer_id IS NOT NULL AND customer_id IS NULL, 'customer_id', NULL)
       ) AS bad_fields,
       bad_fields <> '' AS is_quarantined
FROM @with_sales_features(flagged)
