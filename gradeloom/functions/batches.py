"""Helpers for the Arrow batches that Spark passes to Python tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa


def runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by key and yield (key, batches), holding one batch in memory at a time."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            row_keys = (
                zip(*(batch[key].to_pylist() for key in keys))
                if keys
                else [()] * batch.num_rows
            )
            start = 0
            for key, group in groupby(row_keys):
                length = len(list(group))
                yield key, batch.slice(start, length)
                start += length

    for key, key_slices in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), key_slices)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def to_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows to a single record batch, mapping NaN to null."""
    columns = zip(*rows) if rows else [()] * len(schema)
    arrays = [
        pa.array(values, dtype, from_pandas=True)
        for values, dtype in zip(columns, schema.types)
    ]
    return pa.record_batch(arrays, schema=schema)


def vectors_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix with one row per array."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array of its rows; the inverse of `vectors_to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in `lists.flatten()`, followed by the total length."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
