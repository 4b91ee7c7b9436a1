-- An expression over parsed_store_lines: each retyped column's name, text and whether it parsed.
[{'name': 'ordernumber', 'text': raw.ordernumber, 'ok': ordernumber IS NOT NULL},
 {'name': 'quantityordered', 'text': raw.quantityordered, 'ok': quantityordered IS NOT NULL},
 {'name': 'priceeach', 'text': raw.priceeach, 'ok': priceeach IS NOT NULL},
 {'name': 'orderlinenumber', 'text': raw.orderlinenumber, 'ok': orderlinenumber IS NOT NULL},
 {'name': 'sales', 'text': raw.sales, 'ok': sales IS NOT NULL},
 {'name': 'orderdate', 'text': raw.orderdate, 'ok': orderdate IS NOT NULL},
 {'name': 'msrp', 'text': raw.msrp, 'ok': msrp IS NOT NULL}]
