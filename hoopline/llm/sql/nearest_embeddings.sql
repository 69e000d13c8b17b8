-- Brute force, for embeddings of up to 64 components.
WITH codes AS (
    SELECT DISTINCT vec_id, coalesce(list_sum(list_transform(embedding, lambda x, place:
        CASE WHEN x > 0 AND NOT isnan(x) THEN 1::HUGEINT << (place - 1) END)), 0)::UBIGINT AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, bit_count(xor(q.code, c.code))::INT AS distance
    FROM codes q JOIN codes c ON q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
    vec_id, distance
FROM distances
QUALIFY rank <= 10
