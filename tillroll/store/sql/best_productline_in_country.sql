SELECT year_id, productline, country, CAST(sum(amount) AS DOUBLE) AS revenue, 1 AS r
FROM (${dated_store_lines})
WHERE country = 'UK'
GROUP BY year_id, productline, country
QUALIFY rank() OVER (PARTITION BY year_id ORDER BY sum(amount) DESC NULLS FIRST) = 1
