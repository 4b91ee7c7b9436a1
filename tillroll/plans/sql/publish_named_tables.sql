SELECT 1 AS edition, * FROM (${publish_tables})
UNION ALL
SELECT 2, * FROM (
    WITH store_clean AS (
        SELECT if(abs(quantityordered - avg(quantityordered) OVER ())
                      > 3 * stddev_samp(quantityordered) OVER (),
                  CAST(round(avg(quantityordered) OVER ()) AS INTEGER),
                  quantityordered) AS quantityordered,
               left(contactlastname, 1) || lower(contactlastname[2:]) AS contactlastname
        FROM (SELECT quantityordered, ${name_columns} FROM (${typed_store_lines}))
    ), months AS (
        SELECT strftime(o.created_at, '%Y-%m') AS month, category, sum(sale_price) AS tpv,
               lag(sum(sale_price)) OVER (PARTITION BY category ORDER BY month NULLS FIRST)
                   AS earlier
        FROM web_order_items AS i
        JOIN web_products AS p ON p.id = i.product_id
        JOIN web_orders AS o USING (order_id)
        GROUP BY month, category
    ), dashboard AS (
        SELECT tpv,
               (SELECT ${percent_text}
                FROM (SELECT 100 * (tpv - earlier) AS top, earlier AS bottom)) AS revenue_growth
        FROM months
    ), segment_customers AS (
        FROM (${rfm_segments}) WHERE segment = 'Steady Regulars'
    )
    ${control_figures}
)
