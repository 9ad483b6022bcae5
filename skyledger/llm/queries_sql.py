"""Brute-force DuckDB SQL reference implementations of the exact search queries."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), products AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products
QUALIFY rank <= 20
"""

_SHINGLES = """list_distinct(list_transform(
        range(1, greatest(len(words) - 3, least(len(words) + 1, 2))), lambda i: array_to_string(words[i:i + 4], ' ')
    ))"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, {_SHINGLES} AS shingles FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM postings own JOIN postings other ON own.shingle = other.shingle AND own.doc_id != other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 80 * (own.size + other.size - count(*))
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other_id) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

_PLAIN_WORDS = "regexp_extract_all(lower(coalesce(text, '')), '[^[:space:][:punct:]]+')"

BENCHMARK_LEAKS = f"""
WITH split AS (
    SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, len(words) AS size, {_SHINGLES} AS shingles
    FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark)
), held AS (
    SELECT doc_id, unnest({_SHINGLES}) AS shingle FROM split
    UNION ALL
    SELECT doc_id, unnest(list_distinct(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )))
    FROM split JOIN (SELECT DISTINCT size FROM items WHERE size BETWEEN 1 AND 4) ON len(words) > size
)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM held JOIN (SELECT item_id, len(shingles) AS item_shingles, unnest(shingles) AS shingle FROM items) USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
"""
