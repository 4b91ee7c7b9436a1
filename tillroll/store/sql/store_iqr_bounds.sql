SELECT quantile_cont(quantityordered, 0.25) AS q1, quantile_cont(quantityordered, 0.75) AS q3,
       q3 - q1 AS iqr, q1 - 1.5 * iqr AS min_value, q3 + 1.5 * iqr AS max_value
FROM (${typed_store_lines})
