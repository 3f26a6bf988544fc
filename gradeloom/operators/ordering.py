"""Row numbers, running totals and top-k rows for large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from gradeloom.operators.distribution import estimate_parallelism
from gradeloom.sources.storage import cut_lineage


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned evenly, summed
    within each partition, and offset by the group's totals from preceding partitions. The ordering must have
    no ties, and the grouping columns must be non-null.
    """
    n_partitions = estimate_parallelism(df.sparkSession)
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned = df.repartitionByRange(n_partitions, *group_by, *order_by)
    partitioned = cut_lineage(
        partitioned.withColumns({"_range": spark_partition_id(), "_amount": amount})
    )
    local_keys = [*group_by, "_range"]

    # This window only processes one subtotal per partition and group, not the input rows.
    offset_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_total = F.sum("_total").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(local_keys).agg(F.sum("_amount").alias("_total"))
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    offsets = broadcast(
        subtotals.select(*local_keys, preceding_total.alias("_shift")).dropna()
    )

    # Keep one task per range; the window's hash partitioning would send several ranges to the same task.
    repartitioned = partitioned.repartitionById(n_partitions, "_range")
    local_window = (
        Window.partitionBy(local_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = repartitioned.withColumn(
        output_col, F.sum("_amount").over(local_window)
    ).join(offsets, local_keys, "left")
    return summed.select(
        *df.columns, expr(f"{output_col} + coalesce(_shift, 0)").alias(output_col)
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a bigint `row_number()` within each group, without shuffling a whole group to one task."""
    return running_total(df, group_by, order_by, lit(1), output_col)


def top_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a skewed group sends at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def last_rows(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the last row. Uses an aggregate so rows are reduced before the shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    latest = df.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    )
    return latest.select(*key, "_last.*")
