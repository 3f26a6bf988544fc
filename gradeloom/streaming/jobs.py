"""Streaming jobs that process all available data in the input tables and then stop.

When rerun with the same `work_dir`, a job resumes from its checkpoint and reads only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators.deliveries import FIELDS
from gradeloom.plans.grading import featurize, grade, pinned_graders
from gradeloom.sources.workspace import Workspace
from gradeloom.streaming import streams
from gradeloom.streaming.arrivals import read_table_stream


def stream_ingest_deliveries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest lines from incoming graded-essay files exactly once, quarantining invalid lines.

    One row per valid line: file_name, essay_id, essay_set, essay, rater1_score, rater2_score, domain1_score.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stream = streams.build_ingest_stream(
        read_table_stream(workspace, "essay_lines"),
        workspace.path("streams/deliveries"),
    )
    return stream.catch_up().filter("status = 'accepted'").select("file_name", *FIELDS)


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest revision of each essay, handling late, duplicate and out-of-order submissions.

    One row per essay_id: revision, essay_set, essay, submitted_at, n_revisions.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    submissions = read_table_stream(workspace, "new_essays")
    return streams.build_latest_revisions_stream(
        submissions, workspace.path("streams/revisions")
    ).catch_up()


def stream_score_new_essays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Grade incoming submissions using per-topic models saved before the stream starts.

    A resumed stream reuses those models and dictionaries, even if the source tables have changed.

    One row per essay_id: revision, essay_set, status, z_score, raw_score.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    pinned_workspace, graders = pinned_graders(workspace, "streams/grades/pinned")

    def grade_batch(essays: DataFrame) -> DataFrame:
        return grade(featurize(pinned_workspace, essays), graders).drop("whole_grade")

    submissions = read_table_stream(workspace, "new_essays")
    return streams.build_grades_stream(
        submissions, grade_batch, workspace.path("streams/grades")
    ).catch_up()


def stream_daily_intake(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track submission and word counts per day and topic.

    One row per submitted_day and essay_set: n_submissions, n_revised, n_words.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return streams.build_daily_intake_stream(
        read_table_stream(workspace, "new_essays"), workspace.path("streams/intake")
    ).catch_up()


def stream_unknown_words(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track out-of-vocabulary words in submissions as candidates for extending the lexicon.

    One row per word: n, n_essays, first_seen.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    submissions = read_table_stream(workspace, "new_essays")
    lexicon = workspace.table("lexicon")
    return streams.build_unknown_words_stream(
        submissions, lexicon, workspace.path("streams/unknown_words")
    ).catch_up()


def stream_grade_norms(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each topic's mapping from raw grade to z-score and percentile as graded essays arrive.

    One row per essay_set and domain1_score: n, z, share_at_or_below.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return streams.build_norms_stream(
        read_table_stream(workspace, "essays"), workspace.path("streams/norms")
    ).catch_up()


def stream_ridge_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each embedding's ridge model as feature rows arrive, reading each row once.

    One row per embedding: n_train, intercept, weights.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    feature_rows = read_table_stream(workspace, "feature_rows")
    labels = workspace.table("feature_labels")
    return streams.build_ridge_models_stream(
        feature_rows, labels, workspace.path("streams/ridge")
    ).catch_up()
