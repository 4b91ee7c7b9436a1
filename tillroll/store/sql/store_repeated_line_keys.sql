SELECT ordernumber, orderlinenumber, count(*) AS row_count,
       count(DISTINCT (raw.quantityordered, raw.priceeach, raw.sales, raw.orderdate, raw.msrp,
                       contactfullname, productline, dealsize, country)) AS versions,
       versions > 1 AS conflicting
FROM (${parsed_store_lines})
WHERE ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL
GROUP BY ordernumber, orderlinenumber
HAVING row_count > 1
