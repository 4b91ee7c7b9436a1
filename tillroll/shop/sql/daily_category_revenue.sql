SELECT strftime(created_at, '%Y-%m-%d') AS dates, category AS product_categories,
       CAST(sum(sale_price) AS DOUBLE) AS revenue
FROM (${catalogue_items})
WHERE CAST(created_at AS DATE) BETWEEN '2022-01-15' AND '2022-04-15'
GROUP BY ALL
