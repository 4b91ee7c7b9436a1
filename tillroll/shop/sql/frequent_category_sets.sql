WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, category
    FROM (${catalogue_items})
    WHERE order_id IS NOT NULL AND category IS NOT NULL
), subsets AS (
    SELECT order_id, [category] AS chosen FROM members
    UNION ALL
    SELECT order_id, list_append(chosen, category)
    FROM subsets
    JOIN members USING (order_id)
    WHERE category > chosen[-1]
)
SELECT array_to_string(chosen, '|') AS categories, CAST(len(chosen) AS INTEGER) AS set_size,
       count(*) AS baskets, count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM subsets
GROUP BY chosen
HAVING 500 * count(*) >= (SELECT count(DISTINCT order_id) FROM members)
