-- An expression: the columns top / bottom as a label such as 12.5%.
rtrim(rtrim(CAST((${rounded_quotient}) AS VARCHAR), '0'), '.') || '%'
