SELECT if(grouping(productline) = 0, 'p', '-') || if(grouping(year_id) = 0, 'y', '-')
           || if(grouping(dealsize) = 0, 'd', '-') AS grain,
       productline, year_id, dealsize,
       count(*) AS line_count, CAST(sum(amount) AS DOUBLE) AS revenue
FROM (${dated_store_lines})
GROUP BY CUBE (productline, year_id, dealsize)
HAVING line_count > 0
