SELECT raw.ordernumber, raw.orderlinenumber, productline, quantityordered,
       (quantityordered - avg(earlier) OVER peers)
           / nullif(stddev_samp(earlier) OVER peers, 0) AS z_score
FROM (
    SELECT *, if(orderdate < '2023-01-01', quantityordered, NULL) AS earlier
    FROM (${parsed_store_lines})
)
WINDOW peers AS (PARTITION BY productline)
QUALIFY orderdate >= '2023-01-01' AND abs(z_score) > 3
