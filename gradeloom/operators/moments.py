"""Compute per-group first and second moments of wide rows in a single pass.

Ridge models, their squared errors, correlations and variance inflation factors are all derived from these
moments, whose size depends only on the number of columns. Each task pre-aggregates its own partition, so
skewed groups do not become a bottleneck.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradeloom.functions.batches import iter_records, runs, to_batch, vectors_to_matrix
from gradeloom.operators.partials import (
    Partial,
    colocate_partials,
    key_fields,
    map_to_partials,
    merge_partials,
)

# Below this pivot, the cross-products have lost too much precision to distinguish near from exact collinearity.
MIN_CHOLESKY_PIVOT = 1e-3
MAX_STACKED_ROWS = 4_096


@dataclass(frozen=True)
class Moments:
    """Summary statistics of `n` rows, where `root.T @ root` is the centred cross-product matrix.

    Storing a factor rather than the matrix itself preserves twice as many significant digits for collinear
    columns, and keeps the summary of a few rows no larger than those rows. Constant columns are exactly zero
    in `root`.
    """

    n: int
    mean: np.ndarray
    root: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        shifted = rows - rows[0]
        offset = shifted.mean(axis=0)
        return cls(len(rows), rows[0] + offset, _compact_factor(shifted - offset))

    @classmethod
    def total(cls, partials: Iterable["Moments"]) -> "Moments":
        """Merge partial moments into the moments of their combined rows (Chan, Golub and LeVeque 1983)."""
        partials = iter(partials)
        first = next(partials)
        n = first.n
        mean = first.mean
        roots = [first.root]
        n_stacked = len(first.root)
        for partial in partials:
            delta = partial.mean - mean
            weight = partial.n / (n + partial.n)
            roots += [partial.root, delta * np.sqrt(n * weight)]
            n = n + partial.n
            mean = mean + delta * weight
            n_stacked = n_stacked + len(partial.root) + 1
            if n_stacked > MAX_STACKED_ROWS:
                roots = [_compact_factor(np.vstack(roots))]
                n_stacked = len(mean)
        return cls(n, mean, _compact_factor(np.vstack(roots)))

    @classmethod
    def decode(cls, n: int, state: bytes) -> "Moments":
        n_cols = int.from_bytes(state[:8])
        values = np.frombuffer(state, offset=8)
        return cls(n, values[:n_cols], values[n_cols:].reshape(-1, n_cols))

    def encode(self) -> bytes:
        return len(self.mean).to_bytes(8) + self.mean.tobytes() + self.root.tobytes()

    def select(self, columns: Sequence[int]) -> "Moments":
        return Moments(self.n, self.mean[columns], self.root[:, columns])

    @property
    def uncentred_root(self) -> np.ndarray:
        return np.vstack([self.root, self.mean * np.sqrt(self.n)])

    @property
    def deviation(self) -> np.ndarray:
        """The population standard deviation of each column."""
        return np.linalg.norm(self.root, axis=0) / np.sqrt(self.n)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN for entries involving a constant column."""
        with np.errstate(invalid="ignore"):
            normalised = self.root / np.linalg.norm(self.root, axis=0)
        return np.clip(normalised.T @ normalised, -1, 1)


def _compact_factor(root: np.ndarray) -> np.ndarray:
    """Return a matrix with the same cross-products as `root` and no more rows than columns."""
    if len(root) <= root.shape[1]:
        return root
    gram = root.T @ root
    nonzero_cols = np.flatnonzero(gram.diagonal())
    if not len(nonzero_cols):
        return root[:1]
    try:
        factor = np.linalg.cholesky(
            gram[np.ix_(nonzero_cols, nonzero_cols)], upper=True
        )
        is_accurate = (
            factor.diagonal() ** 2
            >= MIN_CHOLESKY_PIVOT**2 * gram.diagonal()[nonzero_cols]
        ).all()
    except np.linalg.LinAlgError:
        is_accurate = False
    compact = np.zeros((len(nonzero_cols), root.shape[1]))
    compact[:, nonzero_cols] = (
        factor if is_accurate else np.linalg.qr(root[:, nonzero_cols], mode="r")
    )
    return compact


def group_moments(
    df: DataFrame, keys: Sequence[str], target: str | None = None
) -> DataFrame:
    """Return each group's encoded `Moments` of `features` as (keys, n, state), with any `target` as the last column."""

    def summarise_batch(batch: pa.RecordBatch) -> Moments:
        matrix = vectors_to_matrix(batch["features"])
        return Moments.of(
            np.column_stack([matrix, batch[target].to_numpy()]) if target else matrix
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Partial]:
        for key, group_batches in runs(batches, keys):
            moments = Moments.total(map(summarise_batch, group_batches))
            yield key, moments.n, moments.encode()

    # Sort within partitions so each task holds only one group's moments at a time, regardless of the group count.
    projected = df.select(*keys, "features", *([target] if target else []))
    sorted_df = projected.sortWithinPartitions(*keys) if keys else projected
    return merge_moments(
        map_to_partials(sorted_df, projected.schema[: len(keys)], reduce_partition)
    )


def merge_moments(partials: DataFrame) -> DataFrame:
    """Merge (keys, n, state) rows by key. To roll up groups, drop a key column first."""

    def merge_states(states: Iterator[tuple[int, bytes]]) -> tuple[int, bytes]:
        moments = Moments.total(Moments.decode(n, state) for n, state in states)
        return moments.n, moments.encode()

    return merge_partials(partials, merge_states)


def map_moments(
    moments: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    schema: str,
    across: str | None = None,
) -> DataFrame:
    """Apply `func` to each group's `Moments` on the executors, prefixing each output row with the group's keys.

    If `across` names a low-cardinality key, such as the split, `func` instead receives a dict mapping each
    value of that key to its moments.
    """
    key_schema = key_fields(moments.drop(across) if across else moments)
    key_names = key_schema.names
    output_schema = StructType([*key_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group_batches in runs(batches, key_names):
            decoded = {
                row.get(across): Moments.decode(row["n"], row["state"])
                for row in iter_records(group_batches)
            }
            if rows := [
                (*key, *row) for row in func(decoded if across else decoded[None])
            ]:
                yield to_batch(rows, arrow_schema)

    return (colocate_partials(moments, key_names) if across else moments).mapInArrow(
        map_partition, output_schema
    )
