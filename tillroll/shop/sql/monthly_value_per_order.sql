WITH months AS (
    SELECT strftime(created_at, '%Y-%m') AS month_year,
           count(DISTINCT user_id) AS distinct_users,
           sum(order_value) AS top,
           count(*) AS bottom
    FROM (${valued_orders})
    WHERE items > 0 AND created_at >= '2019-01-01' AND created_at < '2022-05-01'
    GROUP BY ALL
)
SELECT month_year, distinct_users, bottom AS order_count, CAST(top AS DOUBLE) AS revenue,
       CAST((${rounded_quotient}) AS DOUBLE) AS average_order_value
FROM months
