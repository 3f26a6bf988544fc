"""Helpers to limit disk and memory usage and to persist intermediate results so they survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from gradeloom.llm.arrays import BLOCK_BYTES
from gradeloom.session import SHUFFLE_CLEANUP_SETTINGS, temporary_settings
from gradeloom.sources.storage import cut_lineage, new_work_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to `BLOCK_BYTES`, unless the session already sets a size.

    Spark's default 64 MB batch is copied several times off-heap, in both the JVM and the Python worker.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, BLOCK_BYTES)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize `df` as a checkpoint and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        # The setting is read when a DataFrame is created, so a new projection is needed.
        return cut_lineage(df.select("*"))


def materialize_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like `checkpoint_rows`, for large data: write compressed Parquet to a new work directory for pruned reads."""
    spark = df.sparkSession
    path = new_work_dir(df.sparkSession)
    with temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        writer = df.write.option("parquet.compression.codec.zstd.level", 1)
        writer.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
