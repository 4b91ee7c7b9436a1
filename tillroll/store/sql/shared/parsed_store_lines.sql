-- The raw export in its proper types, with the original text of each line in "raw" and its sales in
-- exact cents in "amount". Where a pattern does not match, it extracts '', which casts to null.
SELECT TRY_CAST(regexp_extract(COLUMNS('^(ordernumber|quantityordered|orderlinenumber|msrp)$'),
                               '^ *[+-]?[0-9]+ *$') AS INTEGER),
       TRY_CAST(regexp_extract(COLUMNS('^(priceeach|sales)$'),
                               '^ *[+-]?[0-9]{1,15}([.][0-9]+)? *$') AS DOUBLE),
       TRY_CAST(regexp_extract(line.sales,
                               '^ *[+-]?[0-9]{1,15}([.][0-9]+)? *$') AS DECIMAL(18, 2)) AS amount,
       CASE WHEN contains(line.orderdate, '0000') THEN NULL
            WHEN regexp_full_match(line.orderdate, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d *')
                THEN try_strptime(trim(line.orderdate), '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(line.orderdate, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
                THEN try_strptime(trim(line.orderdate), '%Y-%m-%d %H:%M:%S') END AS orderdate,
       contactfullname, productline, dealsize, country, line AS raw
FROM store_lines_raw AS line
