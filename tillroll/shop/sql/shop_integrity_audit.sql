WITH checks (check_name, failing_rows, total_rows) AS (
    SELECT 'orders_repeated_id', count(*) - count(DISTINCT order_id), count(*) FROM web_orders
    UNION ALL
    SELECT 'orders_unknown_user',
           count(*) FILTER ((user_id IN (SELECT id FROM web_users)) IS NOT TRUE), count(*)
    FROM web_orders
    UNION ALL
    SELECT 'orders_without_items',
           count(*) FILTER ((order_id IN (SELECT order_id FROM web_order_items)) IS NOT TRUE),
           count(*)
    FROM web_orders
    UNION ALL
    SELECT 'orders_null_time', count(*) - count(created_at), count(*) FROM web_orders
    UNION ALL
    SELECT 'items_repeated_id', count(*) - count(DISTINCT id), count(*) FROM web_order_items
    UNION ALL
    SELECT 'items_null_time', count(*) - count(created_at), count(*) FROM web_order_items
    UNION ALL
    SELECT 'items_unknown_order',
           count(*) FILTER ((order_id IN (SELECT order_id FROM web_orders)) IS NOT TRUE), count(*)
    FROM web_order_items
    UNION ALL
    SELECT 'items_unknown_product',
           count(*) FILTER ((product_id IN (SELECT id FROM web_products)) IS NOT TRUE), count(*)
    FROM web_order_items
    UNION ALL
    SELECT 'items_null_price', count(*) - count(sale_price), count(*) FROM web_order_items
    UNION ALL
    SELECT 'products_null_cost', count(*) - count(cost), count(*) FROM web_products
    UNION ALL
    SELECT 'products_blank_category', count(*) - count(nullif(category, '')), count(*)
    FROM web_products
    UNION ALL
    SELECT 'products_never_sold',
           count(*) FILTER ((id IN (SELECT product_id FROM web_order_items)) IS NOT TRUE), count(*)
    FROM web_products
)
FROM checks
