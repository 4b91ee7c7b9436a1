WITH months AS (
    SELECT strftime(o.created_at, '%Y-%m') AS month_year,
           count(DISTINCT user_id) AS distinct_users,
           sum(CAST(sale_price AS DECIMAL(28, 2)) * num_of_item) AS top,
           count(CAST(sale_price AS DECIMAL(28, 2)) * num_of_item) AS bottom
    FROM web_orders AS o
    JOIN web_order_items USING (order_id)
    WHERE o.created_at < '2022-05-01'
    GROUP BY ALL
)
SELECT month_year, distinct_users, CAST((${rounded_quotient}) AS DOUBLE) AS average_order_value
FROM months
