SELECT DISTINCT id, order_id, product_id, created_at, sale_price
FROM web_order_items
