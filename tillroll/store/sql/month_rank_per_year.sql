SELECT year_id, month_id, CAST(sum(amount) AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER best_first AS INTEGER) AS r
FROM (${dated_store_lines})
GROUP BY year_id, month_id
WINDOW best_first AS (PARTITION BY year_id ORDER BY sum(amount) DESC NULLS FIRST)
