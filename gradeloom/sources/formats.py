"""Readers and writers for the output formats: Parquet, CSV and whole text files."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gradeloom.functions.batches import runs
from gradeloom.sources.storage import qualify_path


@dataclass(frozen=True)
class Parquet:
    """Parquet files, partitioned by the `partition_by` columns."""

    partition_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str) -> None:
        # zstd compresses text and vectors much better than Spark's default codec.
        df.write.partitionBy(*self.partition_by).parquet(path, compression="zstd")

    def read(
        self, spark: SparkSession, path: str | list[str], schema: StructType
    ) -> DataFrame:
        # ignoreInvalidPartitionPaths lets one scan read the partition directories of several tables.
        return spark.read.load(
            path, "parquet", schema, ignoreInvalidPartitionPaths=True
        )


@dataclass(frozen=True)
class Csv:
    """RFC 4180 files that preserve leading and trailing spaces, quotes, line breaks and full double precision.

    Spark sorts by `partition_by` when writing, which spills wide rows to disk. If there is a single partition
    column and all its `values` are given, each partition is written in a separate scan to avoid the sort.
    """

    header: bool = True
    compression: str = "none"
    partition_by: tuple[str, ...] = ()
    values: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str) -> None:
        if self.values:
            (column,), unpartitioned_csv = self.partition_by, Csv(
                self.header, self.compression
            )
            for value in self.values:
                unpartitioned_csv.write(
                    df.filter(df[column] == value).drop(column),
                    f"{path}/{column}={value}",
                )
            return
        # On numeric columns, gzip's fastest level is several times faster and the files are only slightly larger.
        writer = df.write.option("zlib.compress.level", "BEST_SPEED")
        writer.partitionBy(*self.partition_by).csv(
            path,
            header=self.header,
            compression=self.compression,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def read(
        self, spark: SparkSession, path: str | list[str], schema: StructType
    ) -> DataFrame:
        data_fields = [field for field in schema if field.name not in self.partition_by]
        has_text = any(field.dataType.typeName() == "string" for field in data_fields)
        # Use a nullValue that never occurs, so unquoted empty fields read as null and quoted ones as empty strings.
        reader = spark.read.options(
            escape='"', nullValue="\0", multiLine=has_text, mode="FAILFAST"
        )
        return reader.csv(path, schema, header=self.header)


@dataclass(frozen=True)
class TextFiles:
    """UTF-8 files with caller-defined names, represented as (file_name, content) rows.

    Consecutive rows in a partition with the same file name are concatenated, so a file can be larger
    than any single value. Spark's writers don't support custom file names, so tasks write through
    PyArrow, which supports mounted file systems, HDFS, S3, GCS and Azure storage.
    """

    def write(self, df: DataFrame, path: str) -> None:
        uri = re.sub(r"^s3[an]:", "s3:", qualify_path(df.sparkSession, path))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = arrow_fs.FileSystem.from_uri(uri)
            n_files, current_dir = 0, None
            for (file_name,), chunks in runs(batches, ["file_name"]):
                file_path = f"{root}/{file_name}"
                if posixpath.dirname(file_path) != current_dir:
                    current_dir = posixpath.dirname(file_path)
                    file_system.create_dir(current_dir)
                # Write then rename, so a failed or duplicate task attempt leaves no partial file at the final path.
                temp_path = f"{current_dir}/.draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    for chunk in chunks:
                        stream.write(b"".join(chunk["content"].to_pylist()))
                file_system.move(temp_path, file_path)
                n_files += 1
            yield pa.record_batch({"n_files": [n_files]})

        df.selectExpr("file_name", "binary(content) AS content").mapInArrow(
            write_files, "n_files long"
        ).count()

    def read(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        return files.selectExpr("_metadata.file_name", "value AS content")


FileFormat = Parquet | Csv | TextFiles
