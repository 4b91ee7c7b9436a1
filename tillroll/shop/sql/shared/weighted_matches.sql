-- Every match of a catalogue item with an order row, weighted by the stated item count.
SELECT strftime(o.created_at, '%Y-%m') AS month, category AS product_category, order_id,
       CAST(sale_price AS DECIMAL(28, 2)) * num_of_item AS weighted_price,
       CAST(cost AS DECIMAL(28, 2)) * num_of_item AS weighted_cost,
       greatest(item.loaded_at, o.loaded_at) AS matched_at
FROM (${catalogue_items}) AS item
JOIN web_orders AS o USING (order_id)
