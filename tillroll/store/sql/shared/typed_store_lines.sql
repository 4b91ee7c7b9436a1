-- The eleven columns of the export in their proper types.
SELECT ordernumber, quantityordered, priceeach, orderlinenumber, sales, orderdate, msrp,
       contactfullname, productline, dealsize, country
FROM (${parsed_store_lines})
