WITH totals AS (
    SELECT order_id, CAST(sum(sale_price) AS DECIMAL(30, 5)) AS total
    FROM web_order_items
    WHERE order_id IS NOT NULL AND sale_price IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *, quantile_cont(total, 0.25) OVER () AS q1, quantile_cont(total, 0.75) OVER () AS q3
    FROM totals
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM placed
)
SELECT order_id, CAST(total AS DOUBLE) AS order_value,
       if(total < low, 'low', 'high') AS side,
       CAST(if(total < low, low, high) AS DOUBLE) AS fence
FROM fenced
WHERE total NOT BETWEEN low AND high
