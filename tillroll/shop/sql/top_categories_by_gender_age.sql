WITH totals AS (
    SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, category,
           coalesce(sum(sale_price), 0) AS total,
           count(DISTINCT user_id) AS buyers
    FROM (SELECT DISTINCT order_id, user_id FROM web_orders)
    JOIN (${catalogue_items}) USING (order_id)
    JOIN web_users ON web_users.id = user_id
    WHERE gender IN ('F', 'M') AND age IS NOT NULL
    GROUP BY ALL
)
SELECT gender, age_band, category, CAST(total AS DOUBLE) AS revenue, buyers,
       CAST(dense_rank() OVER (PARTITION BY gender, age_band ORDER BY total DESC) AS INTEGER) AS r
FROM totals
QUALIFY r <= 3
