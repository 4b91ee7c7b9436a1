SELECT CAST(created_at AS DATE) AS sale_day, category, count(*) AS item_count,
       CAST(sum(sale_price) AS DOUBLE) AS revenue
FROM (${catalogue_items})
WHERE created_at IS NOT NULL
GROUP BY ALL
