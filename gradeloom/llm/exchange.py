"""A batched shuffle for grouping billions of small records by key.

A Spark row per signature or suffix would cost far more than the record itself. Tasks therefore shuffle NumPy
records as compressed payloads, and each receiving task reads one bucket of keys as a single array.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from gradeloom.llm.arrays import releasing, run_bounds, run_starts, mix64
from gradeloom.operators.distribution import estimate_parallelism

PAYLOAD_SCHEMA = "task int, n int, payload binary"


@dataclass(frozen=True)
class ShuffleConfig:
    """Partitioning and skew settings. They do not affect results.

    Each task receives about `bucket_bytes` of records and sends to at most `fan_out` tasks. A key is hot if it
    occurs in at least `hot_documents` documents of a 1-in-`sample_one_in` sample. The top `max_hot_keys` hot keys
    are broadcast and split across tasks, so any other key has less than about 1 / `max_hot_keys` of the records.
    """

    bucket_bytes: int = 2**25
    fan_out: int = 1024
    sample_one_in: int = 256
    hot_documents: int = 16
    max_hot_keys: int = 2**20


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records of `dtype` by `key` into `n_buckets` buckets, one per task."""

    dtype: np.dtype
    key: Callable[[np.ndarray], np.ndarray]
    n_buckets: int
    tuning: ShuffleConfig

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        dtype: np.dtype,
        key: Callable,
        n_records: float,
        tuning: ShuffleConfig,
    ) -> "Exchange":
        n_buckets = max(
            estimate_parallelism(spark),
            math.ceil(n_records * dtype.itemsize / tuning.bucket_bytes),
        )
        return cls(dtype, key, n_buckets, tuning)

    def deal(
        self,
        df: DataFrame,
        map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    ) -> DataFrame:
        """Shuffle the records that `map_fn` produces for each partition. A task reads its bucket with `open`.

        With more buckets than `fan_out`, a single shuffle would shrink payloads to individual records. The bucket
        id is therefore resolved one base-`fan_out` digit per shuffle, most significant first.
        """
        spans = [1]
        while spans[0] * self.tuning.fan_out < self.n_buckets:
            spans.insert(0, spans[0] * self.tuning.fan_out)
        for span in spans:
            payloads = df.mapInArrow(
                releasing(self._sender(map_fn, span)), PAYLOAD_SCHEMA
            )
            df = payloads.repartitionById(self.n_buckets, "task")
            map_fn = self._unwrap
        return df

    def open(self, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        """Deserialize all records in a task's bucket into one array."""
        return concatenate(list(self._unwrap(batches)), self.dtype)

    def _sender(self, map_fn: Callable, span: int) -> Callable:
        def partition_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in buffer_arrays(
                map_fn(batches), self.tuning.bucket_bytes // 2
            ):
                buckets = (mix64(self.key(records)) % np.uint64(self.n_buckets)).astype(
                    np.int64
                )
                order = stable_argsort(buckets // span)
                tasks, payloads = [], []
                starts, counts = run_bounds(run_starts(buckets[order] // span))
                for start, n in zip(starts, counts):
                    tasks.append(self._relay(int(buckets[order[start]]), span))
                    payloads.append(self._wrap(records.take(order[start : start + n])))
                columns = (
                    pa.array(tasks, pa.int32()),
                    pa.array(counts, pa.int32()),
                    pa.array(payloads, pa.binary()),
                )
                yield pa.record_batch(list(columns), ["task", "n", "payload"])

        return partition_records

    def _relay(self, bucket: int, span: int) -> int:
        """Pick a target task in the bucket's span using the sender's partition id, which is stable across retries."""
        span_start = bucket - bucket % span
        return span_start + TaskContext.get().partitionId() % min(
            span, self.n_buckets - span_start
        )

    def _wrap(self, records: np.ndarray) -> bytes:
        column_bytes = b"".join(records[name].tobytes() for name in self.dtype.names)
        return pa.Codec("zstd", compression_level=1).compress(
            column_bytes, asbytes=True
        )

    def _unwrap(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for n, payload in zip(batch["n"].to_pylist(), batch["payload"]):
                column_bytes = pa.decompress(
                    payload.as_buffer(), n * self.dtype.itemsize, "zstd"
                )
                records = np.empty(n, self.dtype)
                for name, (field_dtype, offset) in self.dtype.fields.items():
                    records[name] = np.frombuffer(
                        column_bytes, field_dtype, n, n * offset
                    )
                yield records


def to_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field. All columns but the first may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def concatenate(arrays: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate(
        [np.empty(0, np.uint8), *(array.view(np.uint8) for array in arrays)]
    ).view(dtype)


def buffer_arrays(
    arrays: Iterable[np.ndarray], flush_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate structured arrays into chunks of at least `flush_bytes`. The last chunk may be smaller."""
    buffer, n_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        n_bytes += array.nbytes
        if n_bytes >= flush_bytes:
            chunk = concatenate(buffer, array.dtype)
            buffer = []
            n_bytes = 0
            yield chunk
    if n_bytes:
        yield concatenate(buffer, buffer[0].dtype)


def stable_argsort(small_keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of keys below 2**31 by packing each key with its index and sorting the result."""
    return np.sort(small_keys << 32 | np.arange(len(small_keys))) & 0xFFFFFFFF


def find_hot_keys(
    docs: DataFrame,
    extract_keys: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    tuning: ShuffleConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot keys in ascending order, along with the smallest sampled doc_id for each.

    `extract_keys` yields pairs of arrays (64-bit keys, doc_ids) for a partition of documents.
    """

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, doc_ids in extract_keys(batches):
            yield pa.record_batch(
                {"key": keys.astype(np.int64), "doc_id": doc_ids.astype(np.int64)}
            )

    sample = docs.filter(pmod(xxhash64("doc_id"), lit(tuning.sample_one_in)) == 0)
    postings = sample.mapInArrow(emit_keys, "key long, doc_id long").distinct()
    counts = postings.groupBy("key").agg(
        count("*").alias("n"), F.min("doc_id").alias("first")
    )
    hot_keys = (
        counts.filter(col("n") >= tuning.hot_documents)
        .orderBy(desc("n"), "key")
        .limit(tuning.max_hot_keys)
    )
    table = hot_keys.toArrow()
    keys = table["key"].to_numpy().astype(np.uint64)
    return np.sort(keys), table["first"].to_numpy()[np.argsort(keys)]
