WITH shares AS (
    SELECT cohort_date, unnest([1, 2, 3, 4]) AS month_index,
           100 * unnest([i1, i2, i3, i4]) AS top, i1 AS bottom
    FROM (${cohort_counts})
), labelled AS (
    SELECT cohort_date, list(${percent_text} ORDER BY month_index) AS labels
    FROM shares
    GROUP BY cohort_date
)
SELECT cohort_date, labels[1] AS i1, labels[2] AS i2, labels[3] AS i3, labels[4] AS i4
FROM labelled
