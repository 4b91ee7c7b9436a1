WITH counted AS (FROM web_orders)
SELECT cohort_date, month_index, count(DISTINCT user_id) AS cnt, cohort_size,
       cnt / cohort_size AS share
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM (${cohort_orders})
)
GROUP BY cohort_date, month_index, cohort_size
