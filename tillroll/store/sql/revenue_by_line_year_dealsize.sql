SELECT productline, year_id, dealsize, CAST(sum(amount) AS DOUBLE) AS revenue
FROM (${dated_store_lines})
GROUP BY ALL
