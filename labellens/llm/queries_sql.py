"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"

# Label each node with its minimum reachable id. Requires `nodes (id)` and symmetric `links (a, b)`.
_CONNECTED_COMPONENTS_SQL = """
    reach(id, other) AS (
        SELECT id, id FROM nodes UNION SELECT id, b FROM reach JOIN links ON a = other
    ),
    components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)
"""

COSINE_GROUPS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
    usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    pairs AS MATERIALIZED (
        SELECT x.vec_id AS a, y.vec_id AS b, x.vector AS u, y.vector AS v
        FROM usable x JOIN usable y ON x.label = y.label AND len(x.vector) = len(y.vector)
    ),
    links AS (SELECT a, b FROM pairs WHERE a != b AND list_cosine_similarity(u, v) >= 0.98),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
           id = component_id AS kept
    FROM components
"""

JACCARD_GROUPS_SQL = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents
    ),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               len(words) AS n
        FROM worded
    ),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM placed QUALIFY place <= greatest(n - 3, 1)
    ),
    nodes AS (
        SELECT doc_id AS id, count(shingle) AS size
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    intersections AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT a, b FROM intersections JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
        WHERE 100 * common >= 85 * (x.size + y.size - common)
    ),
    {_CONNECTED_COMPONENTS_SQL}
    SELECT id AS doc_id, size AS n_shingles, component_id FROM nodes JOIN components USING (id)
"""

WORDS_OUTSIDE_REPEATS_SQL = f"""
    WITH worded AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN_SQL}) AS words FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               len(words) AS n
        FROM worded
    ),
    passages AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
        FROM placed
    ),
    starts AS (
        SELECT doc_id, word, place,
               place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
        FROM passages
    ),
    judged AS (
        SELECT doc_id, word, place,
               bool_or(repeats) OVER (
                   PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM starts
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
