WITH whole AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), products AS (
    SELECT query.vec_id AS query_id, item.vec_id, list_inner_product(query.vector, item.vector)::BIGINT AS score
    FROM whole query JOIN whole item ON query.vec_id != item.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products
QUALIFY rank <= 5
