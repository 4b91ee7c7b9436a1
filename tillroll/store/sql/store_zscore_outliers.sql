SELECT quantityordered,
       (quantityordered - avg(quantityordered) OVER ())
           / nullif(stddev_samp(quantityordered) OVER (), 0) AS z_score
FROM (${typed_store_lines})
QUALIFY abs(z_score) > 2
