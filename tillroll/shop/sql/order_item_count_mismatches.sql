SELECT order_id, max(num_of_item) AS stated_items, count(DISTINCT item.id) AS found_items,
       CASE WHEN count(o.order_id) = 0 THEN 'no_order'
            WHEN stated_items IS NULL THEN 'not_stated'
            WHEN found_items < stated_items THEN 'items_missing'
            WHEN found_items > stated_items THEN 'items_extra' END AS problem
FROM web_orders AS o
FULL JOIN web_order_items AS item USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY 1
HAVING problem IS NOT NULL
