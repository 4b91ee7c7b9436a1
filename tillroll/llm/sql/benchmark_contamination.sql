WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, ${alphanumeric_words} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, ${alphanumeric_words} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0),
runs AS (
    SELECT doc, unnest(generate_series(1, len(words) - size + 1)) AS first,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)),
hit_words AS (
    SELECT doc, item, unnest(range(first, first + size)) AS word
    FROM runs JOIN windows USING (phrase)),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
