SELECT strftime(created_at, '%Y-%m') AS month_year,
       count(DISTINCT user_id) AS total_user,
       count(DISTINCT order_id) AS total_order
FROM web_orders
WHERE status = 'Complete' AND created_at >= '2019-01-01' AND created_at < '2022-05-01'
GROUP BY ALL
