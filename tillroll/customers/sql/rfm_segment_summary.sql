SELECT segment, count(*) AS customers, avg(r) AS mean_r, avg(f) AS mean_f,
       CAST(sum(m) AS DOUBLE) AS total_m
FROM (SELECT *, ${high_is_best_code} AS rfm_score FROM (${exact_metrics}))
LEFT JOIN segment_score ON scores = rfm_score
GROUP BY segment
