"""DuckDB reference queries for `language`."""

from functools import reduce

from gradeloom.functions.placeholders import TAG_COUNTS, TAGS
from gradeloom.functions.text_sql import WORD_COUNT
from gradeloom.plans.intake_sql import MERGED_ESSAYS
from gradeloom.plans.labels_sql import LABELLED_ESSAYS

_SURFACE_COUNTS = f"{WORD_COUNT} AS nb_words, " + ", ".join(
    f"len(regexp_extract_all(essay, '@({'|'.join(tags)})'))::INTEGER AS {name}"
    for name, tags in TAG_COUNTS.items()
)

_BLANKED_TEXT = reduce(
    lambda text, tag: rf"regexp_replace({text}, '@{tag}[^\n]', ' ', 'g')",
    TAGS,
    r"translate(essay, '\/()[]{}', repeat(' ', 8))",
)

# CTEs that check and correct spelling and grammar. They expect the essays in a relation named `texts`.
_LANGUAGE_CHECK_CTES = r"""
with_rules AS (
    SELECT *, (SELECT coalesce(list(grammar_rules ORDER BY rule_id), []) FROM grammar_rules) AS in_order
    FROM texts),
pieces AS (
    SELECT essay_id, generate_subscripts(all_pieces, 1) AS place, unnest(all_pieces) AS piece
    FROM (SELECT essay_id, regexp_extract_all(essay, '@\pL*|\pL+|[^@\pL]+') AS all_pieces FROM texts)),
misspelt AS (
    SELECT essay_id, place, lower(piece) AS word FROM pieces
    WHERE regexp_matches(piece, '^\pL') AND lower(piece) NOT IN (SELECT word FROM lexicon)),
wildcards AS (
    SELECT word, freq, unnest(flatten(list_transform(
               range(length(word) + 1),
               lambda i: [word[:i] || '*' || word[i + 1:], word[:i] || '*' || word[i + 2:]]))) AS pattern
    FROM (SELECT word, freq FROM lexicon UNION SELECT word, NULL FROM misspelt)
    WHERE length(word) <= (SELECT max(length(word)) + 1 FROM lexicon)),
suggestions AS (
    SELECT wrong.word, count(DISTINCT known.word) AS n_candidates,
           first(known.word ORDER BY known.freq DESC, known.word) AS suggestion
    FROM wildcards wrong JOIN wildcards known USING (pattern)
    WHERE wrong.freq IS NULL AND known.freq IS NOT NULL GROUP BY wrong.word),
respelt AS (
    SELECT essay_id, string_agg(coalesce(suggestion, piece), '' ORDER BY place) AS respelt_text,
           count(word) AS n_unknown, count(suggestion) AS n_suggested
    FROM pieces LEFT JOIN misspelt USING (essay_id, place) LEFT JOIN suggestions USING (word)
    GROUP BY essay_id),
checked AS (
    SELECT *, if(essay IS NULL, NULL, coalesce(n_unknown, 0))::INTEGER AS n_unknown_words,
           if(essay IS NULL, NULL, coalesce(n_suggested, 0))::INTEGER AS n_replaced,
           if(essay IS NULL, NULL, coalesce(list_sum(list_transform(
               in_order, lambda rule: len(regexp_extract_all(essay, rule.match_regex)))), 0))::INTEGER
               AS n_rule_hits,
           n_unknown_words + n_rule_hits AS nb_orth_error,
           list_reduce(
               list_transform(
                   in_order, lambda rule: [rule.match_regex, replace(rule.replacement, '\', '\\')]),
               lambda so_far, rule: [regexp_replace(so_far[1], rule[1], rule[2], 'g')],
               [coalesce(respelt_text, essay)])[1] AS corrected_text
    FROM with_rules LEFT JOIN respelt USING (essay_id))
"""

_CHECKED_ESSAYS = f"WITH texts AS (FROM essays), {_LANGUAGE_CHECK_CTES}"

_CORRECTED_ROWS = f"""
SELECT * REPLACE ({_BLANKED_TEXT} AS essay)
FROM (SELECT essay_id, essay_set, domain1_score, corrected_text AS essay, {_SURFACE_COUNTS}, nb_orth_error
      FROM checked WHERE domain1_score IS NOT NULL)
"""

SURFACE_FEATURES = f"SELECT essay_id, {_SURFACE_COUNTS} FROM essays"

PLACEHOLDER_USAGE = f"""
SELECT essay_set, regexp_extract(found, '[A-Z]+') AS tag, count(*) AS n_mentions,
       count(DISTINCT essay_id) AS n_essays, count(DISTINCT (essay_id, found)) AS n_entities
FROM (SELECT *, unnest(regexp_extract_all(essay, '@({"|".join(TAGS)})[0-9]+')) AS found FROM essays)
GROUP BY ALL
"""

TEXTS_WITHOUT_PLACEHOLDERS = f"SELECT essay_id, {_BLANKED_TEXT} AS essay FROM essays"

LANGUAGE_ERROR_COUNTS = f"""{_CHECKED_ESSAYS}
SELECT essay_id, n_unknown_words, n_rule_hits, nb_orth_error FROM checked
"""

SPELLING_SUGGESTIONS = f"""{_CHECKED_ESSAYS}
SELECT word, count(*) AS n, count(DISTINCT essay_id) AS n_essays,
       coalesce(n_candidates, 0)::INTEGER AS n_candidates, suggestion
FROM misspelt LEFT JOIN suggestions USING (word) GROUP BY word, n_candidates, suggestion
"""

CORRECTED_TEXTS = f"{_CHECKED_ESSAYS} SELECT essay_id, corrected_text AS essay, n_replaced FROM checked"

GRAMMAR_RULE_HITS = """
SELECT essay_set, rule.rule_id, sum(len(regexp_extract_all(essay, rule.match_regex)))::BIGINT AS n_hits,
       count(*) FILTER (regexp_matches(essay, rule.match_regex)) AS n_essays,
       n_essays / count(*) AS essay_share
FROM (SELECT *, unnest((SELECT list(grammar_rules) FROM grammar_rules)) AS rule FROM essays)
WHERE essay IS NOT NULL GROUP BY essay_set, rule.rule_id
"""

QUINTILE_WRITING_PROFILE = f"""
WITH texts AS ({LABELLED_ESSAYS}), {_LANGUAGE_CHECK_CTES}
SELECT essay_set, rank_group, count(*) AS n, avg(domain1_score) AS mean_score,
       avg({WORD_COUNT}) AS mean_words,
       100 * sum(nb_orth_error) / nullif(sum({WORD_COUNT}), 0) AS errors_per_100_words
FROM checked WHERE essay IS NOT NULL GROUP BY essay_set, rank_group
"""

CORRECTED_ESSAYS = f"{_CHECKED_ESSAYS} {_CORRECTED_ROWS}"

REFRESHED_ESSAYS = f"""
WITH texts AS ({MERGED_ESSAYS}), {_LANGUAGE_CHECK_CTES},
same_text AS (
    SELECT essay_id, essay FROM texts
    INTERSECT SELECT essay_id, essay FROM essays WHERE domain1_score IS NOT NULL)
SELECT *, essay_id NOT IN (SELECT essay_id FROM same_text) AS recomputed FROM ({_CORRECTED_ROWS})
"""
