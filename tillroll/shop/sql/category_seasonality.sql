WITH kept AS (
    FROM (${catalogue_items}) WHERE created_at IS NOT NULL
), around AS (
    SELECT *, list(units) OVER thirteen AS counts
    FROM (${category_series})
    WINDOW thirteen AS (PARTITION BY category ORDER BY x ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
), trends AS (
    SELECT *, (list_sum(counts) - counts[1] / 2 - counts[13] / 2) / 12 AS trend FROM around
)
SELECT category, CAST(month(DATE '1970-01-01' + to_months(x)) AS INTEGER) AS month_id,
       count(*) AS years_used, avg(units / trend) AS seasonal_index
FROM trends
WHERE trend > 0
GROUP BY ALL
