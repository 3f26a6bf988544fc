"""DuckDB reference query for the trigram model in `probe`."""

from gradeloom.functions.text_sql import RAW_TOKENS

EXEMPLAR_TRIGRAMS = f"""
WITH texts AS (SELECT {RAW_TOKENS} AS tokens FROM essays WHERE essay_set = 1 AND domain1_score > 10),
triples AS (
    SELECT unnest(['', ''] || tokens[:-2]) AS context_1, unnest([''] || tokens) AS context_2,
           unnest(tokens || ['']) AS next_token
    FROM texts WHERE len(tokens) > 0)
SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY context_1, context_2) AS probability
FROM triples GROUP BY context_1, context_2, next_token
"""
