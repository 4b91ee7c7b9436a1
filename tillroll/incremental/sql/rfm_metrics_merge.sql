SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS f,
       CAST(sum(amount) AS DOUBLE) AS m,
       CASE WHEN min(loaded_at) >= '2023-07-01' THEN 'inserted'
            WHEN max(loaded_at) >= '2023-07-01' THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (${ledger_lines})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
