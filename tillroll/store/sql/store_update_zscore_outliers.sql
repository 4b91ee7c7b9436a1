SELECT * REPLACE (
    if(abs(quantityordered - avg(quantityordered) OVER ())
           > 2 * stddev_samp(quantityordered) OVER (),
       CAST(round(avg(quantityordered) OVER ()) AS INTEGER),
       quantityordered) AS quantityordered
)
FROM (${typed_store_lines})
