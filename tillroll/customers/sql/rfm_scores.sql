SELECT customer_id,
       CAST(ntile(5) OVER (ORDER BY r DESC NULLS FIRST, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY f DESC NULLS FIRST, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY m DESC NULLS FIRST, customer_id) AS INTEGER) AS m_score,
       concat(r_score, f_score, m_score) AS rfm_score
FROM (${exact_metrics})
