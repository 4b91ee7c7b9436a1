WITH totals (report, row_count, total) AS (
    SELECT 'store_null_blank_counts', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (${store_null_blank_counts})
    UNION ALL
    SELECT 'store_clean_table', count(*), sum(quantityordered) FROM (${store_clean_table})
    UNION ALL
    SELECT 'revenue_by_line_year_dealsize', count(*), sum(revenue)
    FROM (${revenue_by_line_year_dealsize})
    UNION ALL
    SELECT 'month_rank_per_year', count(*), sum(revenue) FROM (${month_rank_per_year})
    UNION ALL
    SELECT 'productline_rank_in_month', count(*), sum(revenue) FROM (${productline_rank_in_month})
    UNION ALL
    SELECT 'best_productline_in_country', count(*), sum(revenue)
    FROM (${best_productline_in_country})
    UNION ALL
    SELECT 'rfm_champions', count(*), count(*) FROM (${rfm_champions})
)
SELECT report, row_count, round(coalesce(total, 0), 2) AS control_total
FROM totals
