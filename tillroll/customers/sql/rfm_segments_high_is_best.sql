SELECT customer_id, rfm_score, segment
FROM (SELECT *, ${high_is_best_code} AS rfm_score FROM (${exact_metrics}))
JOIN segment_score ON scores = rfm_score
