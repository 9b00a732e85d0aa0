-- For every fiftieth vector id, the five largest inner products of vectors in steps of 1/256.
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
        floor(256 * unnest(embedding)::DOUBLE) AS x
    FROM embeddings
), usable AS (
    SELECT * FROM components QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY vec_id)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, sum(q.x::BIGINT * v.x::BIGINT)::BIGINT AS score
    FROM usable q JOIN usable v USING (place)
    WHERE q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
