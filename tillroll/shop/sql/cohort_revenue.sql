WITH counted AS (${valued_orders})
SELECT cohort_date, month_index, cohort_size, CAST(sum(order_value) AS DOUBLE) AS revenue,
       CAST(sum(sum(order_value)) OVER so_far AS DOUBLE) AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_user
FROM (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_date) AS cohort_size
    FROM (${cohort_orders})
)
GROUP BY cohort_date, month_index, cohort_size
WINDOW so_far AS (PARTITION BY cohort_date ORDER BY month_index)
