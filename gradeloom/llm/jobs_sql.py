"""Brute-force DuckDB SQL reference queries for the three deduplication jobs."""

# Given `links` (a, b) in both directions, `roots` maps each linked node to the smallest node in its component.
_COMPONENTS = """
reachable AS (
    SELECT a, b FROM links UNION SELECT reachable.a, links.b FROM reachable JOIN links ON reachable.b = links.a),
roots AS (SELECT a AS node, min(b) AS root FROM reachable GROUP BY a)
"""

SIMILAR_DOCUMENT_GROUPS = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))),
{_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) LEFT JOIN roots ON node = doc_id
"""

REPEATED_PASSAGES = """
WITH
bytes AS (
    SELECT doc_id, unnest(digits) AS byte, generate_subscripts(digits, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)),
strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes),
judged AS (SELECT *, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS seen FROM strings),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged),
edged AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN edged USING (doc_id) GROUP BY doc_id
"""

SIMILAR_EMBEDDING_GROUPS = f"""
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other ON len(one.vector) = len(other.vector)
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95),
{_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id AND b <> a) AS n_links,
       coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN roots ON node = vec_id
"""
