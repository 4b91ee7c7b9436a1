SELECT CAST(created_at AS DATE) AS order_day,
       count(DISTINCT order_id) FILTER (NOT late) AS on_time_orders,
       count(DISTINCT order_id) - on_time_orders AS late_orders,
       count(*) FILTER (late) AS late_rows
FROM (SELECT *, loaded_at > created_at + INTERVAL 72 HOUR AS late FROM web_orders)
WHERE created_at IS NOT NULL
GROUP BY order_day
