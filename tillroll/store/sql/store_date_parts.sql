SELECT raw.ordernumber, raw.orderlinenumber, orderdate, ${calendar_columns}
FROM (${parsed_store_lines})
