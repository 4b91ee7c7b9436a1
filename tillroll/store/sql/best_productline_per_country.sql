SELECT country, year_id, productline, CAST(sum(amount) AS DOUBLE) AS revenue,
       revenue / nullif(sum(sum(amount)) OVER market, 0) AS share
FROM (${dated_store_lines})
WHERE amount IS NOT NULL AND year_id IS NOT NULL
GROUP BY country, year_id, productline
WINDOW market AS (PARTITION BY country, year_id)
QUALIFY sum(amount) = max(sum(amount)) OVER market
