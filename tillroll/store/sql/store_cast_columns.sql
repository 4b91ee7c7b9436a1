SELECT ordernumber, quantityordered, priceeach, orderlinenumber, sales, orderdate, msrp,
       contactfullname, productline, dealsize, country,
       coalesce(array_to_string(
           [cell.name FOR cell IN cells IF NOT cell.ok AND trim(cell.text, ' ') <> ''], ','
       ), '') AS bad_columns
FROM (SELECT *, ${parse_results} AS cells FROM (${parsed_store_lines}))
