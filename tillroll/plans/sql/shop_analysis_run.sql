WITH totals (report, row_count, total) AS (
    SELECT 'monthly_users_orders', count(*), sum(total_order) FROM (${monthly_users_orders})
    UNION ALL
    SELECT 'monthly_order_value', count(*), sum(average_order_value) FROM (${monthly_order_value})
    UNION ALL
    SELECT 'age_extreme_counts', count(*), sum(user_count) FROM (${age_extreme_counts})
    UNION ALL
    SELECT 'monthly_product_profit_rank', count(*), sum(sales) FROM (${monthly_product_profit_rank})
    UNION ALL
    SELECT 'daily_category_revenue', count(*), sum(revenue) FROM (${daily_category_revenue})
    UNION ALL
    SELECT 'category_monthly_metrics', count(*), sum(tpv) FROM (${category_monthly_metrics})
    UNION ALL
    SELECT 'cohort_retention', count(*), sum(CAST(rtrim(i2, '%') AS DOUBLE))
    FROM (${cohort_retention})
)
SELECT report, row_count, round(coalesce(total, 0), 2) AS control_total
FROM totals
