"""DuckDB reference SQL that the corpus queries are tested against."""

_VALID_VECTORS_CTE = """
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) > 0
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)"""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TOP_INNER_PRODUCTS = f"""
WITH {_VALID_VECTORS_CTE},
integers AS (SELECT vec_id, list_transform(v, lambda x: floor(256 * x)) AS v FROM usable),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM integers q JOIN integers c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scored WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""

EXACT_NEIGHBOURS = f"""
WITH {_VALID_VECTORS_CTE},
directed AS (SELECT * FROM usable WHERE len(list_filter(v, lambda x: x <> 0)) > 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.v, c.v) AS score
    FROM directed q JOIN directed c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER nearest)::INT AS rank, vec_id, score
FROM scored WINDOW nearest AS (PARTITION BY query_id ORDER BY score, vec_id) QUALIFY rank <= 10
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS_EXPR}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
