-- A select list: the calendar parts of the column orderdate.
CAST(quarter(orderdate) AS INTEGER) AS qtr_id,
CAST(month(orderdate) AS INTEGER) AS month_id,
CAST(year(orderdate) AS INTEGER) AS year_id
