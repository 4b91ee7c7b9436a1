WITH earners AS (
    SELECT product_id, sum(sale_price) AS earned
    FROM (${catalogue_items})
    GROUP BY ALL
    HAVING earned > 0
), running AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(earned) OVER best_first AS so_far, sum(earned) OVER () AS total
    FROM earners
    WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, CAST(earned AS DOUBLE) AS revenue, revenue_rank,
       CAST(so_far AS DOUBLE) / total AS cumulative_share,
       CASE WHEN so_far - earned < 0.80 * total THEN 'A'
            WHEN so_far - earned < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM running
