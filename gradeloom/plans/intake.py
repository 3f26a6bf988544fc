"""Ingestion jobs for essays delivered as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from gradeloom.operators.deliveries import (
    FIELDS,
    audit_files,
    infer_columns,
    upsert_deliveries,
    validate_lines_by_header,
    validate_lines,
)
from gradeloom.operators.distribution import ensure_parallelism
from gradeloom.operators.ordering import last_rows
from gradeloom.sources.essay_files import (
    essays_to_files,
    files_to_essays,
    read_delivery_lines,
)
from gradeloom.sources.formats import Parquet, TextFiles
from gradeloom.sources.stages import Stage
from gradeloom.sources.storage import cut_lineage
from gradeloom.sources.workspace import Workspace

DELIVERY_INPUTS = ("essay_lines", "deliveries")


def load_delivered_lines(workspace: Workspace) -> DataFrame:
    """Read the `essay_lines` table, falling back to the files in `<data_dir>/deliveries` if it doesn't exist."""
    if workspace.has_table("essay_lines"):
        return ensure_parallelism(
            workspace.table("essay_lines"), "file_name", "line_no"
        )
    return read_delivery_lines(workspace.spark, workspace.input_path("deliveries"))


def ingest_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Append new lines to the table in `folder` and return the full table.

    A single write puts valid lines in the `status=accepted` partition and invalid ones in `status=quarantined`,
    so the two stay consistent. Lines are keyed by file name, line number and content hash, so a file
    redelivered under the same name appends only its changed lines.
    """
    stage = Stage(lines.sparkSession, folder, Parquet(partition_by=("status",)))
    validated = validate_lines(
        lines.withColumn("line_digest", expr("unhex(md5(line_bytes))"))
    )
    if not stage.is_finished():
        return stage.publish(validated)
    new_lines = cut_lineage(
        validated.join(
            stage.read_all(), ["file_name", "line_no", "line_digest"], "left_anti"
        )
    )
    if not new_lines.isEmpty():
        stage.save(new_lines.select(validated.columns))
    return stage.read_all()


def ingest_by_header(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a directory of windows-1252 TSV files, whose schemas may differ, as a new version of `table`.

    Returns the valid rows of that version: the six essay columns, then any extra columns. Invalid lines are
    written to the `status=quarantined` partition.
    """
    validated = validate_lines_by_header(read_delivery_lines(spark, folder))
    published = Stage(spark, table, Parquet(partition_by=("status",))).publish(
        validated
    )
    return published.filter("status = 'accepted'").select("essay.*")


def filter_accepted_essays(ingested: DataFrame) -> DataFrame:
    return ingested.filter("status = 'accepted'").select(*FIELDS)


def ingest_essay_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the delivered windows-1252 files into a typed Parquet table, quarantining invalid lines.

    The load is incremental: a rerun appends only new lines.

    One row per valid line: essay_id, essay_set, essay, rater1_score, rater2_score, domain1_score.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return filter_accepted_essays(
        ingest_lines(
            load_delivered_lines(workspace), workspace.path("delivered_essays")
        )
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's scored and unscored lines, and its invalid lines by failure reason.

    One row per file_name: n_lines, n_wrong_fields, n_missing_key, n_bad_number, n_unscored, n_scored.
    """
    return audit_files(load_delivered_lines(Workspace(spark, data_dir)))


def infer_delivery_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered file, to reveal schema drift between files.

    One row per file_name and column_no: column_name, inferred_type, n_values.
    """
    return infer_columns(load_delivered_lines(Workspace(spark, data_dir)))


def upsert_delivered_essays(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert new deliveries and regrades into the essays and publish a new version, retaining earlier ones.

    One row per essay_id: essay_set, essay, rater1_score, rater2_score, domain1_score, outcome.
    """
    workspace = Workspace(spark, data_dir, work_dir, reads=())
    merged = upsert_deliveries(
        workspace.table("essays"), load_delivered_lines(workspace)
    )
    return workspace.stage("merged_essays").publish(merged)


def essays_from_text_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each submission's latest revision to its own text file, and read the files back as essay rows.

    One row per essay_id: essay_set, essay, n_chars.
    """
    workspace = Workspace(spark, data_dir, work_dir, reads=["new_essays"])
    latest = last_rows(workspace.table("new_essays"), ["essay_id"], ["revision"])
    files = workspace.stage("essay_files", TextFiles()).ensure(
        lambda: essays_to_files(latest)
    )
    return files_to_essays(files).withColumn("n_chars", length("essay"))
