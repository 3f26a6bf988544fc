"""DuckDB SQL equivalents of the streaming results in `jobs` after all input has been processed."""

from gradeloom.functions.text_sql import CHECKED_WORDS, WORD_COUNT
from gradeloom.plans.intake_sql import ESSAY_COLUMNS, VALID_LINES
from gradeloom.plans.labels_sql import LABELLED_ESSAYS

DELIVERED_ESSAYS_BY_FILE = f"SELECT file_name, {ESSAY_COLUMNS} FROM ({VALID_LINES})"

LATEST_REVISIONS = """
SELECT *, count(*) OVER (PARTITION BY essay_id) AS n_revisions
FROM (SELECT DISTINCT essay_id, revision, essay_set, essay, submitted_at FROM new_essays)
QUALIFY revision = max(revision) OVER (PARTITION BY essay_id)
"""

DAILY_INTAKE = f"""
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day, essay_set, count(*) AS n_submissions,
       count(*) FILTER (revision > 1) AS n_revised, coalesce(sum({WORD_COUNT}), 0)::BIGINT AS n_words
FROM (SELECT DISTINCT * FROM new_essays) WHERE submitted_at IS NOT NULL GROUP BY ALL
"""

UNKNOWN_WORDS = f"""
SELECT word, count(*) AS n, count(DISTINCT essay_id) AS n_essays, min(submitted_at) AS first_seen
FROM (SELECT *, lower(unnest({CHECKED_WORDS})) AS word FROM (SELECT DISTINCT * FROM new_essays))
ANTI JOIN lexicon USING (word) GROUP BY word
"""

GRADE_NORMS = f"""
SELECT essay_set, domain1_score, count(*) AS n, any_value(score) AS z, max(pct_rank) AS share_at_or_below
FROM ({LABELLED_ESSAYS}) GROUP BY essay_set, domain1_score
"""
