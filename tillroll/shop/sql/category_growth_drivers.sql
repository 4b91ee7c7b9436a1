WITH sold AS (
    SELECT product_id, category, year(i.created_at) AS year_id, count(*) AS units,
           sum(sale_price) AS revenue
    FROM web_order_items AS i JOIN web_products AS p ON p.id = i.product_id
    WHERE i.created_at IS NOT NULL AND sale_price IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT coalesce(later.category, earlier.category) AS category,
           coalesce(later.year_id, earlier.year_id + 1) AS year_id,
           earlier.units AS old_units, earlier.revenue AS old_revenue, later.units, later.revenue,
           earlier.units IS NOT NULL AND later.units IS NOT NULL AS in_both,
           (SELECT ${rounded_quotient}
            FROM (SELECT earlier.revenue * later.units AS top, earlier.units AS bottom))
               AS at_old_price
    FROM sold AS earlier
    FULL JOIN sold AS later
        ON later.product_id = earlier.product_id AND later.year_id = earlier.year_id + 1
), totals AS (
    SELECT category, year_id, coalesce(sum(old_revenue), 0) AS earned_before,
           coalesce(sum(revenue), 0) AS earned,
           coalesce(sum(old_revenue) FILTER (in_both), 0) AS base,
           sum(old_units) FILTER (in_both) AS units_before,
           sum(units) FILTER (in_both) AS units_now,
           coalesce(sum(at_old_price), 0) AS remixed,
           coalesce(sum(revenue) FILTER (in_both), 0) AS repriced,
           coalesce(sum(revenue) FILTER (NOT in_both), 0) AS gained,
           coalesce(sum(old_revenue) FILTER (NOT in_both), 0) AS lost
    FROM paired
    WHERE year_id > (SELECT min(year_id) FROM sold) AND year_id <= (SELECT max(year_id) FROM sold)
    GROUP BY ALL
), bridged AS (
    SELECT *, coalesce((SELECT ${rounded_quotient}
                        FROM (SELECT base * units_now AS top, units_before AS bottom)), 0) AS scaled
    FROM totals
)
SELECT category, CAST(year_id AS INTEGER) AS year_id,
       CAST(earned_before AS DOUBLE) AS previous_revenue, CAST(earned AS DOUBLE) AS revenue,
       CAST(scaled - base AS DOUBLE) AS volume_effect,
       CAST(remixed - scaled AS DOUBLE) AS mix_effect,
       CAST(repriced - remixed AS DOUBLE) AS price_effect, CAST(gained AS DOUBLE) AS new_effect,
       CAST(-lost AS DOUBLE) AS lost_effect
FROM bridged
