WITH counted AS (FROM web_orders)
SELECT cohort_date,
       count(DISTINCT user_id) FILTER (month_index = 1) AS i1,
       count(DISTINCT user_id) FILTER (month_index = 2) AS i2,
       count(DISTINCT user_id) FILTER (month_index = 3) AS i3,
       count(DISTINCT user_id) FILTER (month_index = 4) AS i4
FROM (${cohort_orders})
GROUP BY cohort_date
