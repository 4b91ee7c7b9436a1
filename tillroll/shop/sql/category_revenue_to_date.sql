WITH sold AS (
    SELECT CAST(created_at AS DATE) AS sale_day, category, sale_price
    FROM (${catalogue_items})
    WHERE sale_day BETWEEN '2022-01-15' AND '2022-04-15'
), zeros AS (
    SELECT DATE '2022-01-15' + CAST(unnest(range(91)) AS INTEGER), category, 0
    FROM (SELECT DISTINCT category FROM sold)
)
SELECT sale_day, category, CAST(sum(sale_price) AS DOUBLE) AS revenue,
       CAST(sum(sum(sale_price)) OVER so_far AS DOUBLE) AS revenue_to_date
FROM (FROM sold UNION ALL FROM zeros)
GROUP BY sale_day, category
WINDOW so_far AS (PARTITION BY category ORDER BY sale_day)
