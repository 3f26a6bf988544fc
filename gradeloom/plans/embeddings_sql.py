"""DuckDB reference queries for the `embeddings` jobs that involve no training."""

from gradeloom.plans.wording_sql import WITH_CORRECTED_TOKENS, WITH_RAW_TOKENS

# Token counts and summed vector for each essay in `texts`. Expects the tokens in a relation named `pooled`.
_VECTOR_SUMS = """
SELECT essay_id, essay_set, coalesce(n_all, 0)::INTEGER AS n_tokens, coalesce(n_found, 0)::INTEGER AS n_known,
       coalesce(total, list_transform(range(300), lambda _: 0::DOUBLE)) AS vectorized
FROM texts
LEFT JOIN (SELECT essay_id, count(*) AS n_all, count(vector) AS n_found
           FROM pooled LEFT JOIN word_vectors USING (word) GROUP BY essay_id) USING (essay_id)
LEFT JOIN (
    SELECT essay_id, list(entry ORDER BY dimension) AS total
    FROM (SELECT essay_id, dimension, sum(n * entry::DOUBLE) AS entry
          FROM (SELECT essay_id, word, count(*) AS n FROM pooled GROUP BY ALL)
          JOIN (SELECT word, generate_subscripts(vector, 1) AS dimension, unnest(vector) AS entry
                FROM word_vectors) USING (word)
          GROUP BY ALL)
    GROUP BY essay_id) USING (essay_id)
"""

SUMMED_ESSAY_VECTORS = (
    f"{WITH_CORRECTED_TOKENS}, pooled AS (FROM token_rows) {_VECTOR_SUMS}"
)

MEAN_ESSAY_VECTORS = f"""{WITH_RAW_TOKENS}, pooled AS (FROM token_rows WHERE NOT is_stop_word)
SELECT essay_id, n_tokens,
       list_transform(vectorized, lambda entry: entry / greatest(n_tokens, 1)) AS vectorized
FROM ({_VECTOR_SUMS})
"""

NEAREST_TO_BIKE = """
WITH usable AS (
    SELECT word, vector::DOUBLE[] AS vector FROM word_vectors WHERE list_dot_product(vector, vector) > 0)
SELECT row_number() OVER (ORDER BY cosine DESC, word)::INTEGER AS place, word, cosine
FROM (SELECT word, list_cosine_similarity(vector, (SELECT vector FROM usable WHERE word = 'bike')) AS cosine
      FROM usable WHERE word <> 'bike')
WHERE cosine IS NOT NULL QUALIFY place <= 5
"""

VECTOR_COVERAGE = f"""{WITH_RAW_TOKENS},
counts AS (
    SELECT essay_set, word, count(*) AS n, word IN (SELECT word FROM word_vectors) AS known
    FROM token_rows GROUP BY essay_set, word)
SELECT essay_set, sum(n)::BIGINT AS n_tokens, sum(if(known, n, 0))::BIGINT AS n_known,
       n_known / n_tokens AS coverage, count(*) AS n_distinct, count(*) FILTER (known) AS n_distinct_known,
       first(word ORDER BY n DESC, word) FILTER (NOT known) AS top_missing
FROM counts GROUP BY essay_set
"""
