SELECT *, (quantity * unit_price)::DECIMAL(28, 4) AS amount FROM @input
