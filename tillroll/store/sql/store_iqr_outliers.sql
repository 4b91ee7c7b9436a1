SELECT line.*, if(quantityordered < min_value, 'low', 'high') AS side,
       if(quantityordered < min_value, min_value, max_value) AS fence
FROM (${typed_store_lines}) AS line
JOIN (${store_iqr_bounds}) ON quantityordered NOT BETWEEN min_value AND max_value
