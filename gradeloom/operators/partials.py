"""Aggregation of array-valued states, such as cross-product matrices or model weights.

A *partial* (partial aggregate) is a row of key columns, a row count `n` and a binary `state`. Each task reduces
its partition to partials, which are then tree-aggregated by key, so a group's raw rows are never sent to one task.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.functions.batches import iter_records, runs, to_batch
from gradeloom.session import ARROW_BATCH_BYTES
from gradeloom.sources.storage import cut_lineage

FAN_IN = 32

Partial = tuple[tuple, int, bytes]
Combine = Callable[[Iterator[tuple[int, bytes]]], tuple[int, bytes]]


def map_to_partials(
    df: DataFrame,
    key_schema: StructType,
    reducer: Callable[[Iterator[pa.RecordBatch]], Iterable[Partial]],
) -> DataFrame:
    """Apply `reducer` to each partition's batches. It must yield (key values, n, state) tuples."""
    schema = StructType(list(key_schema)).add("n", "long").add("state", "binary")
    arrow_schema = to_arrow_schema(schema)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for key, n, state in reducer(batches):
            buffer.append((*key, n, state))
            buffer_bytes += len(state)
            if buffer_bytes >= ARROW_BATCH_BYTES:
                yield to_batch(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield to_batch(buffer, arrow_schema)

    return df.mapInArrow(reduce_partition, schema)


def key_fields(partials: DataFrame) -> StructType:
    return StructType(
        [field for field in partials.schema if field.name not in ("n", "state")]
    )


def merge_partials(
    partials: DataFrame, combine: Combine, n_tasks: int | None = None
) -> DataFrame:
    """Tree-aggregate the partials into one per key. `combine` receives an iterator of (n, state) pairs.

    Tree depth grows with `n_tasks`, the number of upstream tasks, so that each merge reads a key's partials
    from at most `FAN_IN` tasks. If it is omitted, the partials are materialized first to count their partitions.
    """
    if n_tasks is None:
        partials = cut_lineage(partials)
        n_tasks = partials.rdd.getNumPartitions()
    keys = key_fields(partials).names
    bucket_id = spark_partition_id()
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        bucketed = partials.withColumn("_lane", bucket_id % n_tasks)
        shuffled = (
            colocate_partials(bucketed, [*keys, "_lane"])
            if keys
            else bucketed.repartitionById(n_tasks, "_lane")
        )
        partials = _merge_adjacent_partials(shuffled, combine)
        bucket_id = col("_lane")
    return _merge_adjacent_partials(
        colocate_partials(partials.drop("_lane"), keys), combine
    )


def colocate_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort so that each key's partials are contiguous and can be iterated with `runs`."""
    return (
        partials.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else partials.repartition(1)
    )


def _merge_adjacent_partials(colocated: DataFrame, combine: Combine) -> DataFrame:
    keys = key_fields(colocated).names

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Partial]:
        for key, key_batches in runs(batches, keys):
            yield key, *combine(
                (partial["n"], partial["state"])
                for partial in iter_records(key_batches)
            )

    return map_to_partials(colocated, key_fields(colocated), merge_partition)


def add_arrays(dtype: type) -> Combine:
    """Return a `combine` function that sums equal-length array states element-wise."""

    def combine(partials: Iterator[tuple[int, bytes]]) -> tuple[int, bytes]:
        count, total = 0, np.zeros(1)
        for n, state in partials:
            count = count + n
            total = total + np.frombuffer(state, dtype)
        return count, total.astype(dtype, copy=False).tobytes()

    return combine
