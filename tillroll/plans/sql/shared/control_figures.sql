-- The six figures of the relations store_clean, dashboard and segment_customers.
SELECT measure, CAST(coalesce(value, 0) AS DOUBLE) AS value
FROM (
    SELECT 'lines' AS measure, count(*) AS value FROM store_clean
    UNION ALL SELECT 'quantity', sum(quantityordered) FROM store_clean
    UNION ALL SELECT 'last_names', count(DISTINCT contactlastname) FROM store_clean
    UNION ALL SELECT 'tpv', sum(tpv) FROM dashboard
    UNION ALL SELECT 'growth', sum(CAST(rtrim(revenue_growth, '%') AS DECIMAL(38, 2)))
              FROM dashboard
    UNION ALL SELECT 'customers', count(*) FROM segment_customers
)
