"""A keyed Parquet table for streaming upserts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from gradeloom.sources.stages import Stage


@dataclass(frozen=True)
class UpsertTable:
    """A log-structured table. `merge` reduces rows to one per key and must be associative and commutative.

    Rewriting the whole table on every batch would get more expensive as it grows. Instead it is stored in
    segments covering 1, 2, 4, ... batches, and each batch is compacted with the newest segments like a carry
    in a binary counter. After n batches, both writes per row and segments per read are at most log2(n) + 1.
    """

    stage: Stage
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch from `foreachBatch`. Idempotent: a replayed batch rewrites the same segment."""
        version = batch_id + 1
        segments_to_compact = [
            self.stage.read(v) for v in set(_parts(batch_id)) - set(_parts(version))
        ]
        self.stage.save(
            self.merge(reduce(DataFrame.unionByName, segments_to_compact, batch_df)),
            version,
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        segments = [
            self.stage.read(version) for version in _parts(self.stage.newest_version())
        ]
        return (
            self.merge(reduce(DataFrame.unionByName, segments))
            if len(segments) > 1
            else self.stage.read()
        )


def _parts(n_batches: int) -> Iterator[int]:
    """Yield the segment versions covering the first `n_batches` batches, e.g. 7, 6 and 4 for 7 batches."""
    while n_batches:
        yield n_batches
        n_batches &= n_batches - 1
