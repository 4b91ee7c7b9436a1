-- Recency, frequency and exact money of the listed customers on 1 January 2024.
SELECT customer_id, CAST(DATE '2024-01-01' - max(order_date) AS INTEGER) AS r,
       count(DISTINCT order_id) AS f, sum(amount) AS m
FROM (${ledger_lines})
JOIN rfm_customers USING (customer_id)
GROUP BY customer_id
