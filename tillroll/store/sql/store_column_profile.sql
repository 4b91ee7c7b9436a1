WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, value) AS equal_values
    FROM store_lines_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(equal_values) - count(value) AS null_rows,
       count(*) FILTER (value = '') AS empty_rows,
       count(*) FILTER (value <> trim(value, ' ')) AS padded_rows,
       count(DISTINCT value) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY equal_values DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(equal_values) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (SELECT column_name FROM (DESCRIBE store_lines_raw))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
