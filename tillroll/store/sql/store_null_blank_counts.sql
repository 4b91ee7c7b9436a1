SELECT CAST(sum(CAST(nullif(COLUMNS('^(order.*|quantityordered|priceeach|sales)$'), '') IS NULL
                     AS INTEGER)) AS BIGINT) AS '\1_nb'
FROM store_lines_raw
