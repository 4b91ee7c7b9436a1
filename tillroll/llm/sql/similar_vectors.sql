WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
queries AS (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0),
scores AS (
    SELECT q.vec_id AS query_id, q.vector, c.vec_id,
           list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM queries q JOIN vectors c ON q.vec_id <> c.vec_id)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id, vector ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
