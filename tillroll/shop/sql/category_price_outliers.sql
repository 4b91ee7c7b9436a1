WITH placed AS (
    SELECT category, price,
           quantile_cont(price, 0.25) OVER peers AS lower_quartile,
           quantile_cont(price, 0.5) OVER peers AS middle,
           quantile_cont(price, 0.75) OVER peers AS upper_quartile,
           avg(price) OVER peers AS mean,
           stddev_samp(price) OVER peers AS deviation,
           1.5 * (upper_quartile - lower_quartile) AS reach
    FROM (SELECT category, CAST(sale_price AS DECIMAL(30, 5)) AS price FROM (${catalogue_items}))
    WHERE price IS NOT NULL
    WINDOW peers AS (PARTITION BY category)
)
SELECT category, count(*) AS item_count,
       CAST(min(lower_quartile) AS DOUBLE) AS q1,
       CAST(min(middle) AS DOUBLE) AS median,
       CAST(min(upper_quartile) AS DOUBLE) AS q3,
       min(mean) AS mean_price, min(deviation) AS stddev_price,
       count(*) FILTER (price < lower_quartile - reach) AS below_fence,
       count(*) FILTER (price > upper_quartile + reach) AS above_fence,
       count(*) FILTER (deviation > 0 AND abs(price - mean) > 2 * deviation) AS z_outliers
FROM placed
GROUP BY category
