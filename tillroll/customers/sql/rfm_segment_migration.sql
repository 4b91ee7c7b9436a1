WITH metrics AS (
    SELECT day, customer_id, day - max(order_date) AS r, count(DISTINCT order_id) AS f,
           sum(amount) AS m
    FROM (SELECT *, unnest([DATE '2023-01-01', DATE '2024-01-01']) AS day FROM (${ledger_lines}))
    JOIN rfm_customers USING (customer_id)
    WHERE order_date < day
    GROUP BY day, customer_id
), codes AS (
    SELECT day, customer_id, ${high_is_best_code} AS scores FROM metrics WHERE day = '2023-01-01'
    UNION ALL
    SELECT day, customer_id, ${high_is_best_code} FROM metrics WHERE day = '2024-01-01'
), moves AS (
    SELECT max(coalesce(segment, 'unlisted')) FILTER (day = '2023-01-01') AS earlier,
           max(coalesce(segment, 'unlisted')) FILTER (day = '2024-01-01') AS later
    FROM codes
    LEFT JOIN segment_score USING (scores)
    GROUP BY customer_id
)
SELECT coalesce(earlier, 'new') AS from_segment, later AS to_segment, count(*) AS customers
FROM moves
GROUP BY ALL
