-- Every item whose product is in the catalogue, with that product.
SELECT item.*, product.name, product.category, product.cost
FROM web_order_items AS item
JOIN web_products AS product ON product.id = item.product_id
