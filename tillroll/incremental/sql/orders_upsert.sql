SELECT *, min(loaded_at) OVER (PARTITION BY order_id) AS first_loaded_at
FROM web_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, status DESC NULLS LAST, created_at DESC NULLS LAST,
             user_id DESC NULLS LAST, num_of_item DESC NULLS LAST
) = 1
