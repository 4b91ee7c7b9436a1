-- The rows of the relation "counted" that name a user and a time, with their place in the cohort.
SELECT *, strftime(min(created_at) OVER buyer, '%Y-%m') AS cohort_date,
       CAST(date_diff('month', min(created_at) OVER buyer, created_at) + 1 AS INT) AS month_index
FROM counted
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
WINDOW buyer AS (PARTITION BY user_id)
