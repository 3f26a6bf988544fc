"""File-based essay sources: delimited delivery files and directories with one text file per essay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    left,
    length,
    lit,
    regexp_extract,
)

from gradeloom.functions.delimited import latin1_to_windows_1252
from gradeloom.operators.distribution import broadcast_summary
from gradeloom.sources.formats import TextFiles
from gradeloom.sources.storage import cut_lineage

ESSAY_FILE_PATTERN = r"^(-?[0-9]+)_(-?[0-9]+)\.txt$"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    sep: str = "\t",
    encoding: str = "windows-1252",
) -> DataFrame:
    """Read delimited files with a header and arbitrary columns; types are inferred unless `schema` is given.

    Spark supports windows-1252 only with a legacy session flag. Such files are read as Latin-1, which preserves
    every byte, and the characters that differ between the two encodings are then remapped.
    """
    needs_transcoding = encoding.lower() in ("windows-1252", "cp1252")
    df = spark.read.csv(
        path,
        schema,
        sep=sep,
        header=True,
        escape='"',
        encoding="ISO-8859-1" if needs_transcoding else encoding,
        inferSchema=schema is None,
    )
    text_columns = [
        name for name, dtype in df.dtypes if needs_transcoding and dtype == "string"
    ]
    return df.withColumns(
        {name: latin1_to_windows_1252(f"`{name}`") for name in text_columns}
    )


def read_delivery_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files in a directory as undecoded lines: (file_name, line_no, line_bytes, delivered_at).

    Lines end with LF or CRLF; a bare CR is treated as content. Large files are read in parallel blocks,
    and only the per-block line counts are shuffled to assign line numbers.
    """
    raw_df = spark.read.text(input_dir, lineSep="\n").selectExpr(
        "binary(value) AS bytes", "_metadata"
    )
    lines = cut_lineage(
        raw_df.selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "substr(bytes, 1, length(bytes) - int(endswith(bytes, X'0D'))) AS line_bytes",
            "_metadata.file_modification_time AS delivered_at",
        )
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        count("*").alias("n"), F.min("serial").alias("first")
    )
    lines_before = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("n")
    block_offsets = block_stats.select(
        "file_name", "block", (lines_before + 1 - col("first")).alias("shift")
    )
    return lines.join(
        broadcast_summary(block_offsets), ["file_name", "block"]
    ).selectExpr("file_name", "serial + shift AS line_no", "line_bytes", "delivered_at")


def essays_to_files(essays: DataFrame) -> DataFrame:
    """Map each non-null essay to a file name `<essay_set>_<essay_id>.txt` and its text with a newline appended."""
    return essays.filter("essay IS NOT NULL").select(
        format_string("%d_%d.txt", "essay_set", "essay_id").alias("file_name"),
        concat("essay", lit("\n")).alias("content"),
    )


def files_to_essays(files: DataFrame) -> DataFrame:
    """Invert `essays_to_files`, skipping files whose names don't match `ESSAY_FILE_PATTERN`."""
    content = col("content")
    return files.filter(col("file_name").rlike(ESSAY_FILE_PATTERN)).select(
        regexp_extract("file_name", ESSAY_FILE_PATTERN, 2)
        .cast("bigint")
        .alias("essay_id"),
        regexp_extract("file_name", ESSAY_FILE_PATTERN, 1)
        .cast("int")
        .alias("essay_set"),
        left(content, length(content) - content.endswith("\n").cast("int")).alias(
            "essay"
        ),
    )


def read_essay_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each `<essay_set>_<essay_id>.txt` under `input_dir` as an (essay_id, essay_set, essay) row."""
    return files_to_essays(TextFiles().read(spark, input_dir))
