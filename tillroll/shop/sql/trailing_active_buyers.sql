WITH bought AS (
    SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day
    FROM web_orders
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS report_day
    FROM bought
)
SELECT report_day,
       count(DISTINCT user_id) FILTER (report_day - day < 1) AS buyers_1d,
       count(DISTINCT user_id) FILTER (report_day - day < 7) AS buyers_7d,
       count(DISTINCT user_id) FILTER (report_day - day < 30) AS buyers_30d,
       count(DISTINCT user_id) AS buyers_90d
FROM calendar
LEFT JOIN bought ON day BETWEEN report_day - 89 AND report_day
GROUP BY report_day
