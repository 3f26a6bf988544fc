"""Readers for archived features from earlier exam sessions, used for diagnostics and model comparisons."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.operators.distribution import ensure_parallelism
from gradeloom.operators.features import design_rows, labelled_rows
from gradeloom.sources.tables import ARCHIVE_TABLES
from gradeloom.sources.workspace import Workspace


def create_archive_workspace(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> Workspace:
    return Workspace(spark, data_dir, work_dir, reads=ARCHIVE_TABLES)


def read_archived_features(workspace: Workspace) -> DataFrame:
    return ensure_parallelism(workspace.table("feature_rows"), "essay_id")


def read_complete_archive_rows(workspace: Workspace) -> DataFrame:
    """Return all complete feature rows, labelled or not."""
    return design_rows(read_archived_features(workspace))


def read_labelled_archive_rows(workspace: Workspace) -> DataFrame:
    """Return the complete feature rows that have a score."""
    return labelled_rows(
        read_archived_features(workspace), workspace.table("feature_labels")
    )
