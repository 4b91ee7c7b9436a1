WITH items AS (${catalogue_items}), orders AS (
    SELECT order_id, strftime(created_at, '%Y-%m') AS month, num_of_item FROM web_orders
), amounts AS (
    SELECT strftime(created_at, '%Y-%m') AS month, sale_price AS by_item_time FROM items
    UNION ALL BY NAME
    SELECT month, sale_price AS by_order_time
    FROM items
    JOIN (SELECT DISTINCT order_id, month FROM orders) USING (order_id)
    UNION ALL BY NAME
    SELECT month, sale_price AS with_repeats,
           CAST(sale_price AS DECIMAL(28, 2)) * num_of_item AS weighted
    FROM items
    JOIN orders USING (order_id)
)
SELECT month, CAST(coalesce(sum(COLUMNS(* EXCLUDE month)), 0) AS DOUBLE)
FROM amounts
GROUP BY month
