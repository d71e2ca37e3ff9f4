-- Closing rows whose inventory id has no opening count.
SELECT * FROM stock_closing AS c
WHERE NOT EXISTS (SELECT 1 FROM stock_opening AS o WHERE o.inventory_id = c.inventory_id)
