-- An expression: the columns top / bottom to two places, halves away from zero. It works in whole
-- cents because DuckDB divides decimals as doubles.
CAST(sign(top) * sign(bottom) AS HUGEINT)
* ((200 * CAST(abs(top) * 100 AS HUGEINT) + CAST(abs(bottom) * 100 AS HUGEINT))
   // nullif(2 * CAST(abs(bottom) * 100 AS HUGEINT), 0))
* 0.01
