WITH metrics AS (
    SELECT user_id AS customer_id,
           CAST(DATE '2024-01-01' - CAST(max(created_at) AS DATE) AS INTEGER) AS r,
           count(*) AS f, sum(order_value) AS m
    FROM (${valued_orders})
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id
)
SELECT customer_id AS user_id, r, f, CAST(m AS DOUBLE) AS m, rfm_score, segment
FROM (SELECT *, ${high_is_best_code} AS rfm_score FROM metrics)
LEFT JOIN segment_score ON scores = rfm_score
