WITH earlier AS (
    WITH counted AS (FROM web_orders WHERE loaded_at < '2023-07-01')
    SELECT cohort_date, month_index, count(DISTINCT user_id) AS users
    FROM (${cohort_orders})
    GROUP BY ALL
), later AS (
    WITH counted AS (FROM web_orders)
    SELECT cohort_date, month_index, count(DISTINCT user_id) AS users
    FROM (${cohort_orders})
    GROUP BY ALL
)
SELECT cohort_date, month_index, coalesce(earlier.users, 0) AS cnt_before,
       coalesce(later.users, 0) AS cnt
FROM earlier
FULL JOIN later USING (cohort_date, month_index)
WHERE month_index <= 4
