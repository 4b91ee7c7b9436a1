SELECT month, product_category, CAST(sum(weighted_price) AS DOUBLE) AS tpv,
       count(DISTINCT order_id) AS tpo, CAST(sum(weighted_cost) AS DOUBLE) AS total_cost,
       CASE WHEN NOT bool_or(early) THEN 'inserted'
            WHEN sum(weighted_price) IS DISTINCT FROM sum(weighted_price) FILTER (early)
                OR sum(weighted_cost) IS DISTINCT FROM sum(weighted_cost) FILTER (early)
                OR tpo <> count(DISTINCT order_id) FILTER (early) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT *, matched_at < '2023-07-01' AS early FROM (${weighted_matches}))
GROUP BY month, product_category
