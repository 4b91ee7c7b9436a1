-- The ledger, with finite sales in exact cents as "amount". A double is rounded as it is written.
SELECT *, TRY_CAST(CAST(sales AS VARCHAR) AS DECIMAL(38, 2)) AS amount
FROM rfm_order_lines
