"""Helpers for reading file streams, deduplicating them and starting streaming queries."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gradeloom.operators.distribution import estimate_parallelism
from gradeloom.session import temporary_settings
from gradeloom.sources.storage import describe, is_directory
from gradeloom.sources.tables import SCHEMAS
from gradeloom.sources.workspace import Workspace

BATCH_BYTES_KEY = "spark.gradeloom.streamBatchBytes"
DEFAULT_BATCH_BYTES = 4 * 2**30
BACKLOG_BATCHES = 3
# Use the on-disk RocksDB state store with changelog checkpointing, unless the session overrides it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory using an input table's declared schema.

    Each micro-batch contains whole files totalling at most `batch_bytes`, or a single larger file.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(input_dir)
    )


def read_table_stream(
    workspace: Workspace, table: str, n_batches: int = BACKLOG_BATCHES
) -> DataFrame:
    """Stream an input table in micro-batches limited by the session's `BATCH_BYTES_KEY` setting.

    Even a small backlog is split into `n_batches`. A directory is streamed in place, so new files are picked up.
    A single file can't be streamed directly: it is split once into the work directory and must not change.
    """
    spark = workspace.spark
    source_path = workspace.input_path(table)
    if not is_directory(spark, source_path):
        landing_stage = workspace.stage(f"arrivals/{table}", reads=[table])
        source_df = workspace.table(table)
        if landing_stage.is_outdated():
            raise ValueError(
                f"{source_path} has changed since it was streamed. Use a new work folder."
            )
        landing_stage.save_once(
            partial(
                source_df.repartition,
                n_batches * max(source_df.rdd.getNumPartitions(), 1),
            )
        )
        source_path = landing_stage.location()
    _, backlog_bytes, *_ = describe(spark, source_path)
    max_bytes = int(spark.conf.get(BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES)))
    return read_parquet_stream(
        spark,
        source_path,
        table,
        min(max_bytes, math.ceil(backlog_bytes / n_batches) or max_bytes),
    )


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late its duplicates arrive.

    Streaming deduplication shuffles every row without partial aggregation. Duplicates are therefore dropped
    within each Arrow batch first, so that a heavily duplicated key doesn't skew the shuffle.
    """

    @arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        indexed_keys = pa.table(
            [*columns, np.arange(len(columns[0]))], [*key_columns, "row"]
        )
        first_indices = indexed_keys.group_by(list(key_columns)).aggregate(
            [("row", "min")]
        )["row_min"]
        return pa.array(np.isin(indexed_keys["row"], first_indices))

    return stream.filter(is_first.asNondeterministic()(*key_columns)).dropDuplicates(
        list(key_columns)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query. Without `trigger_interval`, it processes the available data and stops."""
    # A streaming query copies the session's settings at startup, so they only need to be overridden until then.
    settings = {
        name: spark.conf.get(name, default)
        for name, default in STATE_STORE_DEFAULTS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(estimate_parallelism(spark))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with temporary_settings(spark, settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
