WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), products AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_alike,
        list_dot_product(a.vector, c.vector)::BIGINT AS score
    FROM vectors AS a JOIN vectors AS c ON a.vec_id <> c.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT * FROM products
    WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT
    p.anchor_id,
    p.vec_id AS positive_id,
    (row_number() OVER (
        PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id
    ))::INTEGER AS rank,
    n.vec_id AS negative_id,
    p.score AS positive_score,
    n.score AS negative_score
FROM positives AS p JOIN products AS n ON p.anchor_id = n.anchor_id
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
