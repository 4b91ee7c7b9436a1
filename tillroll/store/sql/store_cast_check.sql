WITH cells AS (
    SELECT unnest(${parse_results}, recursive := true) FROM (${parsed_store_lines})
), retyped AS (
    SELECT unnest(['ordernumber', 'quantityordered', 'priceeach', 'orderlinenumber', 'sales',
                   'orderdate', 'msrp']) AS name
)
SELECT name AS column_name,
       count(*) FILTER (ok) AS valid_rows,
       count(ok) - count(text) AS null_rows,
       count(*) FILTER (trim(text, ' ') = '') AS blank_rows,
       count(*) FILTER (NOT ok AND trim(text, ' ') <> '') AS malformed_rows,
       min(text) FILTER (NOT ok AND trim(text, ' ') <> '') AS first_malformed,
       blank_rows = 0 AND malformed_rows = 0 AS castable
FROM retyped
LEFT JOIN cells USING (name)
GROUP BY name
