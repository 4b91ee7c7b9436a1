SELECT ordernumber, orderlinenumber, contactfullname, ${name_columns}
FROM store_lines_raw
