"""DuckDB equivalents of the queries in `gaugefold.llm.queries` that can be expressed in SQL."""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        CAST(list_inner_product(asked.vector, found.vector) AS BIGINT) AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id % 20 = 0 AND asked.vec_id != found.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""
