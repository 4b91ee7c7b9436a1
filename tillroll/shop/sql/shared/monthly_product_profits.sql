-- Exact sales, cost and profit per month of the item and product.
SELECT strftime(created_at, '%Y-%m') AS month_year, product_id, name AS product_name,
       sum(sale_price) AS sales, sum(cost) AS cost, sum(sale_price) - sum(cost) AS profit
FROM (${catalogue_items})
GROUP BY ALL
