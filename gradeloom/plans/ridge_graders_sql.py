"""DuckDB SQL equivalent of the length-only baseline in `ridge_graders`."""

from gradeloom.functions.text_sql import WORD_COUNT
from gradeloom.plans.labels_sql import LABELLED_ESSAYS

LENGTH_BASELINE = f"""
WITH points AS (
    SELECT essay_set, split, score, {WORD_COUNT} AS words FROM ({LABELLED_ESSAYS}) WHERE essay IS NOT NULL),
lines AS (
    SELECT essay_set, regr_sxy(score, words) / (regr_sxx(score, words) + 1) AS slope,
           avg(score) - slope * avg(words) AS intercept
    FROM points WHERE split = 'train' GROUP BY essay_set)
SELECT essay_set, split, count(*) AS n, slope, intercept, avg((score - intercept - slope * words) ** 2) AS mse
FROM points JOIN lines USING (essay_set) GROUP BY ALL
"""
