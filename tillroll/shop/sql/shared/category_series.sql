-- Units and revenue of each category in every month from the first to the last month of the
-- relation "kept", with zeros where it has none. Months are counted from January 1970.
WITH sold AS (
    SELECT category, date_diff('month', DATE '1970-01-01', created_at) AS x, 1 AS unit, sale_price
    FROM kept
), zeros AS (
    SELECT category, unnest(range((SELECT min(x) FROM sold), (SELECT max(x) + 1 FROM sold))), 0, 0
    FROM (SELECT DISTINCT category FROM sold)
)
SELECT category, x, sum(unit) AS units, sum(sale_price) AS revenue
FROM (FROM sold UNION ALL FROM zeros)
GROUP BY ALL
