WITH scored AS (
    SELECT raw, quantityordered,
           abs(quantityordered - avg(quantityordered) OVER ()) AS distance,
           stddev_samp(quantityordered) OVER () AS deviation
    FROM (${parsed_store_lines})
    WHERE quantityordered IS NOT NULL
), flagged AS (
    SELECT raw.ordernumber, raw.orderlinenumber, raw.sales, quantityordered,
           min_value IS NOT NULL AS outside_fences,
           distance > 2 * deviation AS over_two, distance > 3 * deviation AS over_three
    FROM scored
    LEFT JOIN (${store_iqr_bounds}) ON quantityordered NOT BETWEEN min_value AND max_value
)
FROM flagged
WHERE outside_fences OR over_two OR over_three
