WITH RECURSIVE remaining AS (
    SELECT 1 AS pass, quantityordered AS quantity
    FROM (${typed_store_lines})
    WHERE quantityordered IS NOT NULL
    UNION ALL
    SELECT pass + 1, quantity
    FROM (
        SELECT *, abs(quantity - avg(quantity) OVER ()) > 3 * stddev_samp(quantity) OVER () AS goes
        FROM remaining
    )
    QUALIFY bool_or(goes) OVER () AND NOT goes
)
SELECT pass AS round_no, count(*) AS values_in, avg(quantity) AS mean_quantity,
       stddev_samp(quantity) AS stddev_quantity,
       coalesce(count(*) - lead(count(*)) OVER (ORDER BY pass), 0) AS removed
FROM remaining
GROUP BY pass
