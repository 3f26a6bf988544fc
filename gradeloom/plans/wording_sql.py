"""DuckDB SQL equivalents of the `wording` queries."""

from gradeloom.functions.text_sql import NORMALIZED_TOKENS, RAW_TOKENS
from gradeloom.operators.terms import FILLER_WORDS
from gradeloom.plans.language_sql import CORRECTED_ESSAYS

# Explode essays into one row per token. The enclosing query must define a `texts` relation.
TOKEN_ROWS = rf"""
SELECT essay_id, essay_set, place, token, coalesce(lemmas.lemma, token) AS word,
       word IN (SELECT lower(word) FROM stop_words) AS is_stop_word,
       token IN {FILLER_WORDS}
           OR token IN (SELECT regexp_replace(lower(word), '\PL', '', 'g') FROM stop_words) AS is_ignored
FROM (SELECT essay_id, essay_set, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
      FROM (SELECT essay_id, essay_set, {NORMALIZED_TOKENS} AS tokens FROM texts))
LEFT JOIN lemmas ON token = form
"""

WITH_RAW_TOKENS = f"WITH texts AS (FROM essays), token_rows AS ({TOKEN_ROWS})"

WITH_CORRECTED_TOKENS = (
    f"WITH texts AS ({CORRECTED_ESSAYS}), token_rows AS ({TOKEN_ROWS})"
)

_PUNCTUATION = """'.,;:!?*-()"'''"""

TOKENIZED_ESSAYS = f"""
SELECT essay_id, if(essay IS NULL, NULL, array_to_string({RAW_TOKENS}, ' ')) AS document,
       list_filter(flatten(list_transform({RAW_TOKENS}, lambda piece:
           string_split(piece[:length(piece) - length(ltrim(piece, {_PUNCTUATION}))], '')
           || [trim(piece, {_PUNCTUATION})]
           || string_split(ltrim(piece, {_PUNCTUATION})[length(trim(piece, {_PUNCTUATION})) + 1:], ''))),
           lambda token: token <> '') AS tokens
FROM essays
"""

LEMMATIZED_ESSAYS = f"""{WITH_RAW_TOKENS}
SELECT essay_id, coalesce(list(token ORDER BY place) FILTER (place > 0), []) AS normalized,
       coalesce(list(word ORDER BY place) FILTER (place > 0), []) AS lemmatized
FROM essays LEFT JOIN token_rows USING (essay_id) GROUP BY essay_id
"""

CONTENT_TOKENS = f"""{WITH_RAW_TOKENS}
SELECT essay_id, coalesce(list(word ORDER BY place) FILTER (NOT is_stop_word), []) AS tokens,
       len(tokens)::INTEGER AS n_tokens
FROM essays LEFT JOIN token_rows USING (essay_id) GROUP BY essay_id
"""

TRAINING_VOCABULARY = f"""{WITH_RAW_TOKENS}
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_index, count(*) AS n,
       count(DISTINCT essay_id) AS n_essays
FROM token_rows WHERE NOT is_stop_word GROUP BY word HAVING count(*) >= 5
"""

TOP_TERMS = f"""{WITH_CORRECTED_TOKENS}
SELECT essay_set, token AS term, count(*) AS n,
       row_number() OVER (PARTITION BY essay_set ORDER BY count(*) DESC, token)::INTEGER AS place,
       count(*) / max(count(*)) OVER (PARTITION BY essay_set) AS weight
FROM (SELECT essay_set, token FROM token_rows WHERE NOT is_ignored)
GROUP BY essay_set, token QUALIFY place <= 200
"""

COLLOCATIONS = f"""{WITH_RAW_TOKENS},
pairs AS (
    SELECT a.essay_set, a.token AS word_1, b.token AS word_2, count(*) AS n
    FROM token_rows a JOIN token_rows b ON a.essay_id = b.essay_id AND a.place + 1 = b.place
    WHERE NOT a.is_ignored AND NOT b.is_ignored GROUP BY ALL),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY essay_set, word_1) AS r,
           sum(n) OVER (PARTITION BY essay_set, word_2) AS c,
           sum(n) OVER (PARTITION BY essay_set) AS t
    FROM pairs)
SELECT essay_set, word_1, word_2, n,
       2 * list_sum(list_transform(
           [[n, r * c], [r - n, r * (t - c)], [c - n, (t - r) * c], [t - r - c + n, (t - r) * (t - c)]],
           lambda cell: if(cell[1] > 0, cell[1] * ln(cell[1] * t / cell[2]), 0))) AS llr
FROM margins WHERE n * t > r * c AND llr > 30
"""
