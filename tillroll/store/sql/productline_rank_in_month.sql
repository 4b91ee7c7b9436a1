SELECT month_id, productline, CAST(sum(amount) AS DOUBLE) AS revenue,
       CAST(dense_rank() OVER (ORDER BY sum(amount) DESC NULLS FIRST) AS INTEGER) AS r
FROM (${dated_store_lines})
WHERE month_id = 11
GROUP BY month_id, productline
