WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', created_at) AS start,
           date_trunc('month', min(created_at) OVER (PARTITION BY user_id)) AS first_month
    FROM web_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), carried AS (
    SELECT user_id, start + INTERVAL 1 MONTH AS start, true AS was_active FROM active
)
SELECT strftime(start, '%Y-%m') AS month_year,
       count(first_month) AS active_users,
       count(*) FILTER (first_month = start) AS new_users,
       count(first_month) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_month < start AND was_active IS NULL) AS returning_users,
       count(*) FILTER (first_month IS NULL) AS lost_users
FROM active
FULL JOIN carried USING (user_id, start)
WHERE start <= (SELECT max(start) FROM active)
GROUP BY ALL
