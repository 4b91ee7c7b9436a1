FROM (${typed_store_lines})
ANTI JOIN (${store_iqr_bounds}) ON quantityordered NOT BETWEEN min_value AND max_value
