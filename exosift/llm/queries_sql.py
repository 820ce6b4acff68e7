"""Brute-force DuckDB reference SQL for the embedding queries, for testing on small tables."""

_FINITE = "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"

EMBEDDING_COMPONENTS = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ), links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other
        FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
        WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
    ), reached AS (
        SELECT vec_id, vec_id AS origin FROM embeddings
        UNION
        SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
    )
    SELECT vec_id,
        (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
        min(origin) AS component_id,
        vec_id = min(origin) AS kept
    FROM reached
    GROUP BY vec_id"""

HIGHEST_INNER_PRODUCTS = f"""
    WITH whole AS MATERIALIZED (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE {_FINITE}
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM whole q JOIN whole c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id,
        score
    FROM scores
    QUALIFY rank <= 10"""
