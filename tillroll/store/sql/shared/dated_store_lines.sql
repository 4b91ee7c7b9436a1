-- The columns that the revenue reports need.
SELECT productline, dealsize, country, amount, ${calendar_columns}
FROM (${parsed_store_lines})
