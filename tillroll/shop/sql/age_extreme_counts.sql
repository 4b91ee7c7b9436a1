SELECT gender, tag, count(*) AS user_count
FROM (${age_extremes})
GROUP BY ALL
