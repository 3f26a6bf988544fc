"""Training labels: standardized grades and the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators.scores import (
    balance_report,
    score_table,
    filter_scored,
    standardize,
)
from gradeloom.operators.splits import exact_split, stable_split
from gradeloom.sources.workspace import Workspace

LABEL_COLUMNS = ("essay_id", "essay_set", "score", "pct_rank", "rank_group")


def read_grades(workspace: Workspace) -> DataFrame:
    """Return (essay_id, essay_set, domain1_score) for the scored essays."""
    return filter_scored(workspace.table("essays")).select(
        "essay_id", "essay_set", "domain1_score"
    )


def read_grades_with_split(workspace: Workspace) -> DataFrame:
    """Return the output of `read_grades` with a `split` column for the exact 70/30 train/test split."""
    grades = read_grades(workspace)
    return grades.withColumn("split", exact_split(grades))


def build_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scored essay's z-score, percentile rank and quintile within its topic.

    One row per essay_id: essay_set, score, pct_rank, rank_group.
    """
    return score_table(read_grades(Workspace(spark, data_dir))).select(*LABEL_COLUMNS)


def score_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-scores' overall mean and standard deviation, to three decimals, to check the standardization.

    A single row: n, mean_z, sd_z.
    """
    return standardize(read_grades(Workspace(spark, data_dir))).selectExpr(
        "count(*) AS n",
        "bround(avg(score), 3) AS mean_z",
        "bround(stddev_samp(score), 3) AS sd_z",
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the scored essays deterministically into exactly 70% train and 30% test.

    One row per essay_id: essay_set, split.
    """
    return read_grades_with_split(Workspace(spark, data_dir)).drop("domain1_score")


def approx_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the scored essays approximately 70/30, with assignments that stay stable as the corpus grows.

    One row per essay_id: essay_set, split.
    """
    return read_grades(Workspace(spark, data_dir)).select(
        "essay_id", "essay_set", stable_split().alias("split")
    )


def standardize_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores from training set statistics only, to avoid leakage from the test set.

    One row per essay_id: essay_set, split, train_mean, train_sd, score.
    """
    essays = read_grades_with_split(Workspace(spark, data_dir))
    return standardize(essays, fit_on=essays.filter("split = 'train'")).selectExpr(
        "essay_id",
        "essay_set",
        "split",
        "topic_mean AS train_mean",
        "topic_sd AS train_sd",
        "score",
    )


def split_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overall and training set grade distributions, using counts and means by topic and quintile.

    One row per subset and essay_set: n_0, n_1, n_2, n_3, n_4, n_all, mean_0, mean_1, mean_2, mean_3, mean_4,
    mean_all.
    """
    return balance_report(
        score_table(read_grades_with_split(Workspace(spark, data_dir)))
    )
