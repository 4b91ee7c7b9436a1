SELECT customer_id, segment
FROM (${rfm_scores})
JOIN segment_score ON scores = rfm_score
