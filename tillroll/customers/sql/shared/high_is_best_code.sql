-- An expression: the RFM code from the columns r, f, m and customer_id, with 555 as the best.
concat(ntile(5) OVER (ORDER BY r DESC NULLS FIRST, customer_id),
       ntile(5) OVER (ORDER BY f NULLS FIRST, customer_id),
       ntile(5) OVER (ORDER BY m NULLS FIRST, customer_id))
