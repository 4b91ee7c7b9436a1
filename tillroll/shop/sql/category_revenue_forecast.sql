WITH kept AS (
    FROM (${catalogue_items}) WHERE created_at IS NOT NULL AND sale_price IS NOT NULL
), started AS (
    FROM (${category_series}) QUALIFY sum(units) OVER (PARTITION BY category ORDER BY x) > 0
), fitted AS (
    SELECT category, count(*) AS months, avg(x) AS mean_x, avg(revenue) AS mean_y, max(x) AS last,
           if(count(*) = 1, 0, regr_slope(revenue, x)) AS slope
    FROM started
    GROUP BY category
)
SELECT category, strftime(DATE '1970-01-01' + to_months(x), '%Y-%m') AS month,
       mean_y + slope * (x - mean_x) AS forecast, slope, CAST(months AS INTEGER) AS months_fitted
FROM (SELECT *, last + unnest([1, 2, 3]) AS x FROM fitted)
