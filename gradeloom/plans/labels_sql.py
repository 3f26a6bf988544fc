"""DuckDB reference queries for `labels`."""

LABELLED_ESSAYS = """
SELECT *, position / topic_size AS pct_rank, ((5 * position - 1) // topic_size)::VARCHAR AS rank_group
FROM (
    SELECT *,
           coalesce((domain1_score - avg(domain1_score) OVER topic)
                    / nullif(stddev_samp(domain1_score) OVER topic, 0), 0) AS score,
           row_number() OVER (topic ORDER BY domain1_score, essay_id) AS position,
           count(*) OVER topic AS topic_size,
           if(row_number() OVER (ORDER BY md5('42:' || essay_id), essay_id)
              <= round_even(7 * count(*) OVER () / 10, 0), 'train', 'test') AS split
    FROM essays WHERE domain1_score IS NOT NULL
    WINDOW topic AS (PARTITION BY essay_set))
"""

SCORE_TABLE = (
    f"SELECT essay_id, essay_set, score, pct_rank, rank_group FROM ({LABELLED_ESSAYS})"
)

SCORE_MOMENTS = f"""
SELECT count(*) AS n, abs(round_even(avg(score), 3)) AS mean_z, round_even(stddev_samp(score), 3) AS sd_z
FROM ({LABELLED_ESSAYS})
"""

TRAIN_TEST_SPLIT = f"SELECT essay_id, essay_set, split FROM ({LABELLED_ESSAYS})"

STANDARDIZED_ON_TRAIN = f"""
SELECT essay_id, essay_set, split, train_mean, train_sd,
       if(train_mean IS NULL, NULL, coalesce((domain1_score - train_mean) / nullif(train_sd, 0), 0)) AS score
FROM (
    SELECT *, avg(if(split = 'train', domain1_score, NULL)) OVER (PARTITION BY essay_set) AS train_mean,
           stddev_samp(if(split = 'train', domain1_score, NULL)) OVER (PARTITION BY essay_set) AS train_sd
    FROM ({LABELLED_ESSAYS}))
"""

SPLIT_BALANCE = f"""
WITH labelled AS ({LABELLED_ESSAYS}),
subsets AS (
    SELECT 'all' AS subset, * FROM labelled UNION ALL SELECT split, * FROM labelled WHERE split = 'train')
SELECT subset, coalesce(essay_set::VARCHAR, 'All') AS essay_set,
       {", ".join(f"count(*) FILTER (rank_group = '{group}') AS n_{group}" for group in range(5))},
       count(*) AS n_all,
       {", ".join(f"avg(score) FILTER (rank_group = '{group}') AS mean_{group}" for group in range(5))},
       avg(score) AS mean_all
FROM subsets GROUP BY GROUPING SETS ((subset, essay_set), (subset))
"""
