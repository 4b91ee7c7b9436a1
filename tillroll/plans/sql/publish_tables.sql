WITH store_clean AS (${store_clean_table}),
     dashboard AS (${category_monthly_metrics}),
     segment_customers AS (${rfm_champions})
${control_figures}
