FROM (${rfm_segments})
WHERE segment = 'Champions'
