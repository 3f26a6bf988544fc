"""Ragged array, hashing and word splitting utilities for Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2**22
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in a `run_starts` mask."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is at most `limit`."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks, so each allocator would otherwise retain its peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing[T](
    task: Callable[[T], Iterable[pa.RecordBatch]],
) -> Callable[[T], Iterator[pa.RecordBatch]]:
    """Wrap a `mapInArrow` function to call `release_memory` when it finishes."""

    def wrapper(batches: T) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def iter_blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks with about `limit` bytes in a string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in slice_by_weight(sizes, limit))


def blockwise(
    function: Callable[[pa.Array], pa.Array], limit: int = BLOCK_BYTES
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a function to process a string or binary column one block at a time."""

    def wrapper(column: pa.Array) -> pa.Array:
        sizes = pc.binary_length(column).fill_null(0).to_numpy()
        results = pa.concat_arrays(
            [function(column[rows]) for rows in slice_by_weight(sizes, limit)]
        )
        release_memory()
        return results

    return wrapper


def unpack(values: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a flat `dtype` array and row offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from a flat array and row offsets; the inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_values, keys).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 finaliser constants."""
    values = values.astype(np.uint64) + GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    n_chunks = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, n_chunks) << 3
    chunks = sliding_uint64(data)[np.repeat(starts, n_chunks) + byte_offsets]
    offsets = lengths_to_offsets(n_chunks)
    chunks[offsets[1:] - 1] <<= ((-lengths & 7) << 3).astype(np.uint64)
    salt = (np.repeat(lengths << 32, n_chunks) + byte_offsets).view(np.uint64)
    return np.add.reduceat(mix64(chunks + salt * GOLDEN_RATIO), offsets[:-1])


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased `WORD`, and each text's offset into the hashes."""
    data, offsets = unpack(texts)
    # Insert a space before and after every text so words don't merge across rows.
    data = np.insert(ascii_lower(data), offsets, 0x20)
    offsets = offsets + np.arange(len(offsets))
    bounds = np.flatnonzero(np.diff(is_space(data))) + 1
    return hash_ranges(data, bounds[::2], bounds[1::2] - bounds[::2]), np.searchsorted(
        bounds[::2], offsets
    )


def word_bounds(
    data: np.ndarray, split_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each `WORD`, also splitting words at `split_offsets`."""
    space_mask = is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] | space_mask[:-1]
    is_boundary[split_offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & ~space_mask),
        np.flatnonzero(is_boundary[1:] & ~space_mask) + 1,
    )


def sum_by_offsets(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array with a 64-bit accumulator. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums
