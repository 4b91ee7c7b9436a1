SELECT item.id AS item_id, order_id, user_id, o.created_at AS ordered_at,
       item.created_at AS item_at, sale_price
FROM web_order_items AS item
JOIN web_orders AS o USING (order_id)
WHERE item_at BETWEEN ordered_at - INTERVAL 1 HOUR AND ordered_at + INTERVAL 72 HOUR
