-- Each distinct order with the number and the value of its items.
SELECT order_id, user_id, o.created_at,
       count(item.id) AS items,
       coalesce(sum(sale_price), 0) AS order_value
FROM (SELECT DISTINCT order_id, user_id, created_at FROM web_orders) AS o
LEFT JOIN web_order_items AS item USING (order_id)
GROUP BY ALL
