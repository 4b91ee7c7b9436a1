SELECT CASE WHEN ordernumber IS NULL THEN 'ordernumber'
            WHEN quantityordered IS NULL THEN 'quantityordered'
            WHEN priceeach IS NULL THEN 'priceeach'
            WHEN orderlinenumber IS NULL THEN 'orderlinenumber'
            WHEN sales IS NULL THEN 'sales'
            WHEN orderdate IS NULL THEN 'orderdate'
            ELSE 'accepted' END AS outcome,
       CAST(year(orderdate) AS INTEGER) AS year_id, count(*) AS row_count,
       CAST(sum(amount) AS DOUBLE) AS revenue
FROM (${parsed_store_lines})
GROUP BY ALL
