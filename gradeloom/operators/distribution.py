"""Partitioning and join helpers: repartition small inputs and broadcast tables based on their measured size."""

from collections.abc import Callable, Sequence
from functools import wraps
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from gradeloom.functions.batches import to_batch
from gradeloom.sources.storage import cut_lineage, is_local_mode

BROADCAST_LIMIT = "spark.gradeloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
MIN_SALTS = 16


def estimate_parallelism(spark: SparkSession) -> int:
    """Estimate the peak number of concurrent tasks. Clusters may scale up, so shuffle partitions also count there."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def ensure_parallelism(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a file scan by a unique key if it has too few splits to use every core.

    Large inputs already have enough splits and are not shuffled. Spark divides medium-sized inputs into about one
    split per core. Some of these may be empty if there are few files, but all contain rows given one file per core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        df.rdd.getNumPartitions() <= cores and len(df.inputFiles()) < cores
    )
    return df.repartition(cores, *key) if needs_repartition else df


def fan_out(df: DataFrame, *key: str) -> DataFrame:
    """Hash-partition by key into one partition per core, ahead of compute-heavy work on small data.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce them into a single task.
    """
    # Partition by a hash expression, since repartitioning by the existing grouping columns is optimised away.
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, xxhash64(*key)
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the configured limit in bytes, or a default that leaves room for the join's hash table on a small heap."""
    heap = spark.conf.get("spark.driver.memory", "1g").lower().removesuffix("b")
    heap_bytes = int(heap.rstrip("kmgt")) * 1024 ** {"k": 1, "g": 3, "t": 4}.get(
        heap[-1], 2
    )
    return int(
        spark.conf.get(
            BROADCAST_LIMIT, str(min(DEFAULT_BROADCAST_LIMIT, heap_bytes // 32))
        )
    )


def once_per_table[T](prepare: Callable[..., T]) -> Callable[..., T]:
    """Cache the result of `prepare(table, ...)` for as long as the materialised DataFrame is referenced.

    This lets a dictionary be measured and broadcast once across all job steps or streaming micro-batches. The
    broadcast is released along with the DataFrame.
    """
    cache, cache_lock = WeakKeyDictionary(), Lock()

    @wraps(prepare)
    def wrapper(table: DataFrame, *args) -> T:
        with cache_lock:
            results, table_lock = cache.setdefault(table, ({}, Lock()))
        cache_key = broadcast_limit(table.sparkSession), *args
        with table_lock:
            if cache_key not in results:
                results[cache_key] = prepare(table, *args)
            return results[cache_key]

    return wrapper


@once_per_table
def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated in-memory size is within the session's broadcast limit."""
    row_bytes = " + ".join(_field_bytes(field) for field in table.schema)
    return table.selectExpr(f"coalesce(sum(16L + {row_bytes}), 0)").first()[
        0
    ] <= broadcast_limit(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised table if it is within the broadcast limit.

    Larger tables fall back to a shuffle join, so use `join_lookup` instead if the other side has skewed keys.
    """
    return broadcast(table) if fits_broadcast(table) else table


def broadcast_summary(summary: DataFrame) -> DataFrame:
    """Checkpoint an expensive table so it is computed only once, then apply `broadcast_if_small`."""
    return broadcast_if_small(cut_lineage(summary))


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a materialised lookup table with few rows per key.

    The table is broadcast if it is small enough. Otherwise the join keys are salted with a hash of `salt_cols`, and
    each lookup row is replicated only for the salts that occur with its key. `how` is inner, left, semi or anti.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    n_salts = max(MIN_SALTS, estimate_parallelism(df.sparkSession))
    salted_df = df.withColumn("_salt", pmod(xxhash64(*salt_cols), n_salts))
    salted_lookup = salted_df.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as fitted models, so that reading it needs no Python task."""
    struct = StructType.fromDDL(schema)
    if not rows:
        return spark.createDataFrame([], struct).limit(0)
    return spark.createDataFrame(
        pa.table(to_batch(rows, to_arrow_schema(struct))), struct
    )


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"16 + 8L * coalesce(array_size(`{field.name}`), 0)"
    if field.dataType.typeName() in ("array", "map", "struct"):
        raise TypeError(f"Can't measure the nested column {field.name}.")
    return "8"
