SELECT month_year, product_id, product_name, CAST(COLUMNS('^(sales|cost|profit)$') AS DOUBLE),
       CAST(dense_rank() OVER lowest_first AS INTEGER) AS rank_per_month
FROM (${monthly_product_profits})
WINDOW lowest_first AS (PARTITION BY month_year ORDER BY profit NULLS FIRST)
QUALIFY rank_per_month <= 5
