"""Score normalization across topics with different grading scales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, try_divide

from gradeloom.functions.numeric import sample_stddev, z_score
from gradeloom.operators.distribution import join_lookup
from gradeloom.operators.ordering import number_rows
from gradeloom.sources.storage import cut_lineage

QUINTILES = 5


def filter_scored(essays: DataFrame) -> DataFrame:
    """Return the essays that have a resolved grade."""
    return essays.filter("domain1_score IS NOT NULL")


def exemplars(essays: DataFrame, topic: int = 1, threshold: int = 10) -> DataFrame:
    """Return the essays in `topic` whose raw grade is strictly above `threshold`."""
    return essays.filter(
        (col("essay_set") == topic) & (col("domain1_score") > threshold)
    )


def topic_statistics(essays: DataFrame) -> DataFrame:
    """Compute the grade count, mean, sample standard deviation, min and max for each topic with grades."""
    return (
        filter_scored(essays)
        .groupBy("essay_set")
        .agg(
            count("*").alias("topic_n"),
            avg("domain1_score").alias("topic_mean"),
            sample_stddev("domain1_score").alias("topic_sd"),
            F.min("domain1_score").alias("topic_min"),
            F.max("domain1_score").alias("topic_max"),
        )
    )


def standardize(essays: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """Return the scored essays with their topic statistics and `score`, the grade as a z-score.

    Statistics are computed from `fit_on`, which defaults to `essays`. Topics missing from `fit_on` get
    null scores.
    """
    statistics = cut_lineage(topic_statistics(essays if fit_on is None else fit_on))
    joined = join_lookup(
        filter_scored(essays), statistics, ["essay_set"], ["essay_id"], "left"
    )
    return joined.withColumn(
        "score", z_score("domain1_score", "topic_mean", "topic_sd")
    )


def score_table(essays: DataFrame, n_buckets: int = QUINTILES) -> DataFrame:
    """Standardize grades and add the per-topic percentile rank `pct_rank` and quantile bucket `rank_group`.

    Essays are ranked by grade and then by id, so equal grades can fall in different buckets. Buckets start at
    '0' and are right-closed: seven essays get 0, 1, 2, 2, 3, 4, 4. All columns of `essays` go through the
    sort, so drop the text column first.
    """
    ranked = number_rows(
        filter_scored(essays), ["essay_set"], ["domain1_score", "essay_id"], "position"
    )
    return standardize(ranked, fit_on=essays).withColumns(
        {
            "pct_rank": expr("position / topic_n"),
            "rank_group": expr(
                f"CAST(({n_buckets} * position - 1) DIV topic_n AS string)"
            ),
        }
    )


def balance_report(labels: DataFrame, n_buckets: int = QUINTILES) -> DataFrame:
    """Cross-tabulate counts and mean scores by topic and quantile bucket, for all essays and the training set.

    `labels` is a `score_table` with a `split` column. The 'All' margins average over essays, not cell means.
    """
    cells = labels.groupBy("essay_set", "rank_group", "split").agg(
        count("*").alias("n"), F.sum("score").alias("total")
    )
    subsets = expr("explode(if(split = 'train', array('all', 'train'), array('all')))")
    topics = expr("explode(array(CAST(essay_set AS string), 'All'))")
    predicates = {bucket: f"rank_group = '{bucket}'" for bucket in range(n_buckets)} | {
        "all": "true"
    }
    counts = [
        f"sum(if({predicate}, n, 0)) AS n_{name}"
        for name, predicate in predicates.items()
    ]
    means = [
        f"try_divide(sum(if({predicate}, total, 0)), sum(if({predicate}, n, 0))) AS mean_{name}"
        for name, predicate in predicates.items()
    ]
    with_margins = cells.withColumn("subset", subsets).withColumn("essay_set", topics)
    return with_margins.groupBy("subset", "essay_set").agg(*map(expr, counts + means))


def grade_norms(grade_counts: DataFrame) -> DataFrame:
    """Add each grade's per-topic `z` and `share_at_or_below` to (essay_set, domain1_score, n) counts.

    The windows process one row per distinct grade in a topic, not one per essay.
    """
    topic_window = Window.partitionBy("essay_set")
    n = col("n")
    grade = col("domain1_score").cast("double")
    topic_count = F.sum(n).over(topic_window)
    with_mean = grade_counts.withColumn(
        "mean", F.sum(n * grade).over(topic_window) / topic_count
    )
    variance = try_divide(
        F.sum(n * (grade - col("mean")) ** 2).over(topic_window), topic_count - 1
    )
    return with_mean.withColumn("sd", sqrt(variance)).select(
        *grade_counts.columns,
        z_score("domain1_score", "mean", "sd").alias("z"),
        (F.sum(n).over(topic_window.orderBy("domain1_score")) / topic_count).alias(
            "share_at_or_below"
        ),
    )
