WITH amounts (source, sold_at, amount) AS (
    SELECT 'web', created_at, sale_price FROM web_order_items
    UNION ALL
    SELECT 'store', orderdate, amount FROM (${parsed_store_lines})
    UNION ALL
    SELECT 'ledger', order_date, amount FROM (${ledger_lines})
), totals AS (
    SELECT strftime(sold_at, '%Y-%m') AS month, source, count(*) AS line_count, sum(amount) AS total
    FROM amounts
    WHERE sold_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT month, source, line_count, CAST(total AS DOUBLE) AS revenue,
       revenue / nullif(sum(total) OVER (PARTITION BY month), 0) AS share
FROM totals
