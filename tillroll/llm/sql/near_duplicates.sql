WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(${lowered_text}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))])
               AS shingles
    FROM worded),
held AS (
    SELECT doc, doc_id, len(shingles) AS size, unnest(shingles) AS shingle
    FROM sets WHERE doc_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc, a.doc_id, a.size, b.doc, b.doc_id, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id),
roots AS (SELECT doc_id, min(other) AS root FROM reached GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id,
       component_id IS NOT DISTINCT FROM doc_id AS kept
FROM sets LEFT JOIN roots USING (doc_id)
