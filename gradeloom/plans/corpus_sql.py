"""DuckDB reference queries for `corpus`."""

from gradeloom.functions.text_sql import WORD_COUNT

COLUMN_PROFILE = """
WITH described AS (SELECT column_name, column_type, row_number() OVER () AS place FROM (DESCRIBE essays)),
counted AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM essays) ON COLUMNS(*) INTO NAME column_name VALUE n_non_null)
SELECT column_name, place::INTEGER AS column_no,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END
           AS data_type,
       (SELECT count(*) FROM essays) AS n_rows, n_non_null
FROM described JOIN counted USING (column_name)
"""

TOPIC_SCORE_OVERVIEW = """
SELECT essay_set, count(essay) AS n_essays, count(domain1_score) AS n_scores,
       count(DISTINCT domain1_score) AS n_distinct, min(domain1_score) AS min_score,
       max(domain1_score) AS max_score, avg(domain1_score) AS mean_score,
       stddev_samp(domain1_score) AS sd_score
FROM essays GROUP BY essay_set
"""

EXEMPLAR_ESSAYS = """
SELECT essay_id, domain1_score, essay FROM essays WHERE essay_set = 1 AND domain1_score > 10
"""

LENGTH_HISTOGRAM = f"""
WITH lengths AS (
    SELECT essay_set, {WORD_COUNT} AS words
    FROM essays WHERE domain1_score IS NOT NULL AND essay IS NOT NULL),
ranges AS (SELECT essay_set, min(words) AS lo, max(words) AS hi FROM lengths GROUP BY essay_set),
filled AS (
    SELECT essay_set, count(*) AS n,
           CASE WHEN hi = lo THEN 1 WHEN words = hi THEN 25
                ELSE 1 + 25 * (words - lo) // (hi - lo) END AS bin_no
    FROM lengths JOIN ranges USING (essay_set) GROUP BY ALL),
bins AS (SELECT *, unnest(range(1, 26))::INTEGER AS bin_no FROM ranges)
SELECT essay_set, bin_no, lo + (bin_no - 1) * (hi - lo) / 25 AS bin_low,
       lo + bin_no * (hi - lo) / 25 AS bin_high, coalesce(n, 0) AS n
FROM bins LEFT JOIN filled USING (essay_set, bin_no)
"""

RATER_AGREEMENT = """
WITH cells AS (
    SELECT essay_set, rater1_score::DOUBLE AS a, rater2_score::DOUBLE AS b, count(*) AS n
    FROM essays WHERE rater1_score IS NOT NULL AND rater2_score IS NOT NULL GROUP BY ALL),
chance AS (
    SELECT essay_set, sum(one.n * other.n * (one.a - other.b) ** 2) / sum(one.n * other.n) AS disagreement
    FROM cells one JOIN cells other USING (essay_set) GROUP BY essay_set)
SELECT essay_set, sum(n)::BIGINT AS n, sum(if(a = b, n, 0)) / sum(n) AS exact_share,
       sum(if(abs(a - b) <= 1, n, 0)) / sum(n) AS adjacent_share, sum(n * (a - b)) / sum(n) AS mean_gap,
       1 - sum(n * (a - b) ** 2) / sum(n) / nullif(disagreement, 0) AS kappa
FROM cells JOIN chance USING (essay_set) GROUP BY essay_set, disagreement
"""

TOPIC_TEXT_INDEX = """
SELECT essay_id, essay_set,
       (sum(length(essay) + 1) OVER (PARTITION BY essay_set ORDER BY essay_id) - length(essay) - 1)::BIGINT
           AS starts_at,
       length(essay)::INTEGER AS n_chars
FROM essays WHERE essay IS NOT NULL
"""
