WITH latest AS (
    SELECT id AS user_id,
           (SELECT max(o.created_at)
            FROM web_orders AS o
            WHERE o.user_id = u.id AND o.created_at < '2022-04-16') AS last_order_at
    FROM web_users AS u
    WHERE u.created_at IS NULL OR u.created_at < '2022-04-16'
)
SELECT user_id, if(last_order_at IS NULL, 'never', 'lapsed') AS kind, last_order_at
FROM latest
WHERE last_order_at IS NULL OR last_order_at < '2022-01-15'
