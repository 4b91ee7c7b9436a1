WITH order_months AS (
    SELECT DISTINCT order_id, date_trunc('month', created_at) AS start
    FROM web_orders
    WHERE created_at IS NOT NULL
), totals AS (
    SELECT start, category, sum(sale_price) AS earned, sum(cost) AS spent,
           count(DISTINCT order_id) AS orders
    FROM (${catalogue_items})
    JOIN order_months USING (order_id)
    GROUP BY ALL
)
SELECT strftime(this.start, '%Y-%m') AS month, this.category,
       CAST(this.earned AS DOUBLE) AS revenue,
       CAST(this.spent AS DOUBLE) AS total_cost,
       CAST(this.earned - this.spent AS DOUBLE) AS profit,
       this.orders AS order_count,
       100 * CAST(this.earned - m.earned AS DOUBLE) / nullif(m.earned, 0) AS revenue_growth,
       100 * (this.orders - m.orders) / m.orders AS order_growth,
       100 * CAST(this.earned - y.earned AS DOUBLE) / nullif(y.earned, 0) AS revenue_growth_yearly
FROM totals AS this
LEFT JOIN totals AS m
    ON m.category IS NOT DISTINCT FROM this.category AND m.start = this.start - INTERVAL 1 MONTH
LEFT JOIN totals AS y
    ON y.category IS NOT DISTINCT FROM this.category AND y.start = this.start - INTERVAL 1 YEAR
