-- Each opening stock row with every closing row of the same inventory id.
SELECT o.inventory_id, o.store AS store_id, trim(o.city, ' ') AS city, o.brand, trim(o.description, ' ') AS description,
       o.size, o.on_hand AS on_hand_beg, coalesce(c.on_hand, 0) AS on_hand_end, o.price, o.start_date, c.end_date
FROM stock_opening AS o LEFT JOIN stock_closing AS c ON o.inventory_id = c.inventory_id
