SELECT * REPLACE (CAST(m AS DOUBLE) AS m)
FROM (${exact_metrics})
