WITH totals AS (
    SELECT month, product_category, sum(weighted_price) AS earned,
           count(DISTINCT order_id) AS tpo, sum(weighted_cost) AS spent
    FROM (${weighted_matches})
    GROUP BY ALL
), steps AS (
    SELECT *, lead(earned) OVER by_month - earned AS more_earned,
           lead(tpo) OVER by_month - tpo AS more_orders
    FROM totals
    WINDOW by_month AS (PARTITION BY product_category ORDER BY month NULLS FIRST)
)
SELECT month, left(month, 4) AS year, product_category, CAST(earned AS DOUBLE) AS tpv, tpo,
       CAST(spent AS DOUBLE) AS total_cost,
       (SELECT ${percent_text} FROM (SELECT 100 * more_earned AS top, earned AS bottom))
           AS revenue_growth,
       (SELECT ${percent_text} FROM (SELECT 100 * more_orders AS top, tpo AS bottom))
           AS order_growth,
       CAST(earned - spent AS DOUBLE) AS total_profit,
       (SELECT CAST((${rounded_quotient}) AS DOUBLE)
        FROM (SELECT earned - spent AS top, spent AS bottom)) AS profit_to_cost_ratio
FROM steps
