WITH items AS (
    FROM web_order_items
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY loaded_at DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 created_at DESC NULLS LAST, sale_price DESC NULLS LAST
    ) = 1
)
SELECT i.id AS item_id, i.order_id, i.product_id, o.user_id, o.status, o.created_at AS ordered_at,
       u.gender, u.age, p.category, i.sale_price, p.cost,
       CAST(CAST(i.sale_price AS DECIMAL(19, 2)) - p.cost AS DECIMAL(19, 2)) AS profit,
       CASE WHEN o.order_id IS NULL THEN 'unknown_order'
            WHEN p.id IS NULL THEN 'unknown_product'
            WHEN o.created_at IS NULL THEN 'undated'
            WHEN i.sale_price IS NULL THEN 'unpriced'
            ELSE 'accepted' END AS outcome
FROM items AS i
LEFT JOIN (${orders_upsert}) AS o ON o.order_id = i.order_id
LEFT JOIN web_users AS u ON u.id = o.user_id
LEFT JOIN web_products AS p ON p.id = i.product_id
