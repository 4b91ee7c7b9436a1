SELECT strftime(created_at, '%Y-%m') AS month_year,
       count(DISTINCT user_id) AS total_user,
       count(DISTINCT order_id) AS total_order
FROM web_orders
GROUP BY ALL
