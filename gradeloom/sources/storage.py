"""Checkpointing and small-file helpers for any Hadoop-compatible file system. None of them deletes data."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a single-machine session without that setting gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gradeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gradeloom-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame like `cut_lineage`, using Parquet for compression and column pruning."""
    path = new_work_dir(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme and host that Spark would use."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def describe(spark: SparkSession, path: str) -> tuple | None:
    """Return (path, size, file count, modification time) for a file or directory, or None if it is missing."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    status = file_system.getFileStatus(hadoop_path)
    summary = file_system.getContentSummary(hadoop_path)
    return (
        status.getPath().toString(),
        summary.getLength(),
        summary.getFileCount(),
        status.getModificationTime(),
    )


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if nothing matches."""
    file_system, hadoop_path = _locate(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by `write_small_file`."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
