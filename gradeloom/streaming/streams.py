"""Stream builders. Each takes a streaming DataFrame and a directory for its checkpoint and output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradeloom.functions.text import word_count
from gradeloom.operators.deliveries import validate_lines
from gradeloom.operators.distribution import broadcast_if_small, fan_out
from gradeloom.operators.features import labelled_rows, train_rows
from gradeloom.operators.moments import group_moments, merge_moments
from gradeloom.operators.ordering import last_rows
from gradeloom.operators.ridge import models_from_moments
from gradeloom.operators.scores import grade_norms, filter_scored
from gradeloom.operators.spelling import unknown_words
from gradeloom.sources.stages import Stage
from gradeloom.sources.storage import cut_lineage
from gradeloom.sources.tables import SUBMISSION_KEY
from gradeloom.streaming import arrivals
from gradeloom.streaming.arrivals import deduplicate_stream
from gradeloom.streaming.upserts import UpsertTable


@dataclass(frozen=True)
class Stream:
    """A configured streaming query. `result()` reads its current output, even while the query is running."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query or resume from its checkpoint. With a trigger interval (e.g. '1 minute') it keeps running."""
        return arrivals.start(
            self.spark, self.writer, f"{self.folder}/checkpoint", trigger_interval
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()


def build_ingest_stream(lines: DataFrame, output_dir: str) -> Stream:
    """Append each line exactly once to the `status=accepted` or `status=quarantined` partition."""
    validated_lines = validate_lines(lines)
    table_path = f"{output_dir}/table"
    writer = (
        validated_lines.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", table_path)
    )
    spark = lines.sparkSession
    return Stream(
        spark,
        output_dir,
        writer,
        lambda: spark.read.schema(validated_lines.schema).parquet(table_path),
    )


def build_latest_revisions_stream(submissions: DataFrame, output_dir: str) -> Stream:
    """Maintain each essay's highest revision and its count of distinct revisions."""

    def merge_revisions(df: DataFrame) -> DataFrame:
        latest = expr(
            "max_by(struct(revision, essay_set, essay, submitted_at), revision) AS latest"
        )
        merged = df.groupBy("essay_id").agg(
            latest, F.sum("n_revisions").alias("n_revisions")
        )
        return merged.select("essay_id", "latest.*", "n_revisions")

    new_revisions = deduplicate_stream(submissions, SUBMISSION_KEY).withColumn(
        "n_revisions", lit(1)
    )
    return _build_upsert_stream(new_revisions, output_dir, merge_revisions)


def build_grades_stream(
    submissions: DataFrame, grade_fn: Callable[[DataFrame], DataFrame], output_dir: str
) -> Stream:
    """Upsert the grade of each essay's highest revision. `grade_fn` receives one row per essay in each batch."""

    def get_latest_revisions(df: DataFrame) -> DataFrame:
        return last_rows(df, ["essay_id"], ["revision"])

    spark = submissions.sparkSession
    table = UpsertTable(Stage(spark, f"{output_dir}/table"), get_latest_revisions)

    def upsert_grades(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            grade_fn(cut_lineage(fan_out(get_latest_revisions(batch_df), "essay_id"))),
            batch_id,
        )

    return Stream(
        spark,
        output_dir,
        submissions.writeStream.foreachBatch(upsert_grades),
        table.read,
    )


def build_daily_intake_stream(submissions: DataFrame, output_dir: str) -> Stream:
    """Count submissions and words per UTC day and topic."""

    def merge_counts(df: DataFrame) -> DataFrame:
        aggregations = [
            F.sum(name).alias(name)
            for name in ("n_submissions", "n_revised", "n_words")
        ]
        return df.groupBy("submitted_day", "essay_set").agg(*aggregations)

    # Reduce texts to word counts before the shuffle. The date is independent of the session time zone.
    word_counts = submissions.filter("submitted_at IS NOT NULL").select(
        *SUBMISSION_KEY,
        "essay_set",
        expr(
            "date_from_unix_date(int(floor(unix_seconds(submitted_at) / 86400))) AS submitted_day"
        ),
        coalesce(word_count("essay"), lit(0)).alias("n_words"),
    )
    counts = deduplicate_stream(word_counts, SUBMISSION_KEY).selectExpr(
        "submitted_day",
        "essay_set",
        "1 AS n_submissions",
        "int(revision > 1) AS n_revised",
        "n_words",
    )
    return _build_upsert_stream(counts, output_dir, merge_counts)


def build_unknown_words_stream(
    submissions: DataFrame, lexicon: DataFrame, output_dir: str
) -> Stream:
    """Maintain each unknown word's occurrence count, essay count and earliest submission time.

    The streaming state holds one key per submission. The table has one row per word and essay, aggregated on read.
    """
    aggregations = F.sum("n").alias("n"), F.min("first_seen").alias("first_seen")
    spark = submissions.sparkSession
    table = UpsertTable(
        Stage(spark, f"{output_dir}/table"),
        lambda df: df.groupBy("word", "essay_id").agg(*aggregations),
    )

    def upsert_words(batch_df: DataFrame, batch_id: int) -> None:
        occurrences = unknown_words(
            cut_lineage(batch_df), lexicon, [*SUBMISSION_KEY, "submitted_at"]
        )
        table.upsert(
            occurrences.selectExpr(
                "word", "essay_id", "1 AS n", "submitted_at AS first_seen"
            ),
            batch_id,
        )

    def read_word_stats() -> DataFrame:
        word_stats = (
            table.read()
            .groupBy("word")
            .agg(*aggregations, count("*").alias("n_essays"))
        )
        return word_stats.select("word", "n", "n_essays", "first_seen")

    return Stream(
        spark,
        output_dir,
        deduplicate_stream(submissions, SUBMISSION_KEY).writeStream.foreachBatch(
            upsert_words
        ),
        read_word_stats,
    )


def build_norms_stream(essays: DataFrame, output_dir: str) -> Stream:
    """Publish each topic's mapping from raw grade to z-score and percentile after every batch."""
    norms_stage = Stage(essays.sparkSession, f"{output_dir}/table")

    def publish_norms(counts: DataFrame, batch_id: int) -> None:
        norms_stage.save(grade_norms(counts), batch_id + 1)

    grade_counts = (
        filter_scored(essays)
        .groupBy("essay_set", "domain1_score")
        .agg(count("*").alias("n"))
    )
    writer = grade_counts.writeStream.outputMode("complete").foreachBatch(publish_norms)
    return Stream(essays.sparkSession, output_dir, writer, norms_stage.read)


def build_ridge_models_stream(
    feature_rows: DataFrame, labels: DataFrame, output_dir: str
) -> Stream:
    """Publish each embedding's ridge model after every batch, equivalent to a full refit on all rows.

    Each batch's moments are merged with the running totals from the previous batch, so no row is read twice.
    """
    spark = feature_rows.sparkSession
    moments_stage = Stage(spark, f"{output_dir}/moments")
    models_stage = Stage(spark, f"{output_dir}/table")

    def update_models(batch_df: DataFrame, batch_id: int) -> None:
        # Semi-join the labels to the batch first to avoid shuffling the full labels table on every batch.
        batch_labels = labels.join(
            broadcast_if_small(batch_df.select("essay_id")), "essay_id", "left_semi"
        )
        moments = group_moments(
            train_rows(labelled_rows(batch_df, batch_labels)), ["embedding"], "score"
        )
        if batch_id > 0:
            moments = merge_moments(moments.unionByName(moments_stage.read(batch_id)))
        models_stage.save(
            models_from_moments(moments_stage.publish(moments, batch_id + 1)),
            batch_id + 1,
        )

    return Stream(
        spark,
        output_dir,
        feature_rows.writeStream.foreachBatch(update_models),
        models_stage.read,
    )


def _build_upsert_stream(
    updates: DataFrame, output_dir: str, merge_fn: Callable[[DataFrame], DataFrame]
) -> Stream:
    table = UpsertTable(Stage(updates.sparkSession, f"{output_dir}/table"), merge_fn)
    return Stream(
        updates.sparkSession,
        output_dir,
        updates.writeStream.foreachBatch(table.upsert),
        table.read,
    )
