WITH days AS (
    SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day
    FROM web_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), gaps AS (
    SELECT user_id, min(day) OVER buyer AS first_day, lag(day) OVER buyer AS day_before,
           day - day_before AS gap
    FROM days
    WINDOW buyer AS (PARTITION BY user_id ORDER BY day)
)
SELECT strftime(first_day, '%Y-%m') AS cohort_date, count(DISTINCT user_id) AS cohort_size,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_users,
       quantile_cont(gap, 0.5) FILTER (day_before = first_day) AS median_first_gap,
       avg(gap) AS mean_gap, quantile_cont(gap, 0.9) AS p90_gap
FROM gaps
GROUP BY ALL
