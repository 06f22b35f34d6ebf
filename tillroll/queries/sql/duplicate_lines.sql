SELECT *, (copies - 1) * quantity * unit_price AS excess_amount
FROM (SELECT *, count(*) AS copies FROM @coerce_types GROUP BY ALL)
WHERE copies > 1
