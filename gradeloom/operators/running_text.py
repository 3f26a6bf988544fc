"""Concatenation of each topic's essays into one space-separated text, ordered by ascending id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, spark_partition_id

from gradeloom.operators.distribution import join_lookup
from gradeloom.operators.ordering import running_total
from gradeloom.sources.storage import cut_lineage


def running_text_index(essays: DataFrame) -> DataFrame:
    """Return each non-null essay's start offset and length, in code points, within its topic's concatenated text."""
    non_null_essays = essays.filter("essay IS NOT NULL")
    lengths = cut_lineage(
        non_null_essays.selectExpr("essay_id", "essay_set", "length(essay) AS n_chars")
    )
    offsets = running_total(
        lengths, ["essay_set"], ["essay_id"], expr("n_chars + 1L"), "next_start"
    )
    return offsets.selectExpr(
        "essay_id", "essay_set", "next_start - n_chars - 1 AS starts_at", "n_chars"
    )


def running_text_files(essays: DataFrame, index: DataFrame) -> DataFrame:
    """Return the concatenated texts as (file_name, content) chunks, with one directory per topic.

    Concatenating a topic's files in name order gives its full text. Each task writes one range of ids, so no
    task has to hold the full text.
    """
    first_ids = cut_lineage(
        index.groupBy("essay_set").agg(F.min("essay_id").alias("first_id"))
    )
    file_name = format_string(
        "essay_set=%d/part-%08d.txt", "essay_set", spark_partition_id()
    )
    return (
        join_lookup(
            essays.filter("essay IS NOT NULL"), first_ids, ["essay_set"], ["essay_id"]
        )
        .selectExpr(
            "essay_set",
            "essay_id",
            "if(essay_id = first_id, '', ' ') || essay AS content",
        )
        .repartitionByRange("essay_set", "essay_id")
        .sortWithinPartitions("essay_set", "essay_id")
        .select(file_name.alias("file_name"), "content")
    )
