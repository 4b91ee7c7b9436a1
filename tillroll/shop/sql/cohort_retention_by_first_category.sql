WITH counted AS (
    FROM web_orders
), placed AS (${cohort_orders}), first_orders AS (
    SELECT user_id, order_id, CAST(year(created_at) AS INTEGER) AS cohort_year
    FROM placed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1
), dearest AS (
    SELECT order_id, category AS first_category
    FROM (${catalogue_items})
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY sale_price DESC NULLS LAST, product_id
    ) = 1
)
SELECT cohort_year, first_category, count(DISTINCT user_id) AS cohort_size,
       count(DISTINCT user_id) FILTER (month_index = 2) AS i2,
       count(DISTINCT user_id) FILTER (month_index = 3) AS i3,
       count(DISTINCT user_id) FILTER (month_index = 4) AS i4
FROM first_orders
LEFT JOIN dearest USING (order_id)
JOIN placed USING (user_id)
GROUP BY ALL
