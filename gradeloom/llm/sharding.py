"""Shard documents using a fixed number of virtual slots.

A document's slot is a hash of its id and never changes. A small, versioned map assigns each slot to a shard.
Rebalancing updates that map, so only the documents in reassigned slots change shard.
"""

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from gradeloom.operators.distribution import create_local_dataframe
from gradeloom.sources.stages import Stage

N_SLOTS = 8192
MAX_SLOTS = 2**20
RECORD_OVERHEAD = 16


def record_bytes() -> Column:
    """Return the record size: the UTF-8 byte length of `text` (0 if null) plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


def virtual_slot(n_slots: int) -> Column:
    """Hash doc_id to a slot, so duplicate texts cause no skew. Equal or null ids share a slot."""
    return pmod(xxhash64(col("doc_id").cast("long")), lit(n_slots)).cast("int")


class SlotMapStore:
    """Versioned slot-to-shard map for one corpus. Each version is a table of (virtual_slot, shard, slot_bytes)."""

    def __init__(self, spark: SparkSession, path: str, n_slots: int = N_SLOTS):
        if not 0 < n_slots <= MAX_SLOTS:
            raise ValueError(
                f"n_slots must be between 1 and {MAX_SLOTS}, as the map is broadcast."
            )
        self.versions = Stage(spark, path)
        self.n_slots = n_slots

    def shards(self, version: int | None = None) -> list[int]:
        """Return the shard of each slot in the given version, defaulting to the latest."""
        slot_map = self.versions.read(version).toArrow().sort_by("virtual_slot")
        if len(slot_map) != self.n_slots:
            raise ValueError(
                f"The saved map has {len(slot_map)} slots, not {self.n_slots}."
            )
        return slot_map["shard"].to_pylist()

    def rebalance(self, docs: DataFrame, n_shards: int, tolerance: float = 0.01) -> int:
        """Rebalance the latest map across `n_shards` shards by slot size, save it, and return the new version."""
        slot_sizes_df = docs.groupBy(virtual_slot(self.n_slots)).agg(
            F.sum(record_bytes())
        )
        bytes_by_slot = dict(slot_sizes_df.collect())
        slot_sizes = [bytes_by_slot.get(slot, 0) for slot in range(self.n_slots)]
        current = self.shards() if self.versions.is_finished() else None
        rows = list(
            zip(
                range(self.n_slots),
                assign_slots(slot_sizes, n_shards, current, tolerance),
                slot_sizes,
            )
        )
        slot_map_df = create_local_dataframe(
            docs.sparkSession, rows, "virtual_slot int, shard int, slot_bytes long"
        )
        self.versions.save(slot_map_df.coalesce(1))
        return self.versions.newest_version()

    def assign(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Add or replace the `virtual_slot` and `shard` columns on every input row, without a shuffle."""
        slot_map_df = create_local_dataframe(
            docs.sparkSession,
            list(enumerate(self.shards(version))),
            "virtual_slot int, shard int",
        )
        slotted_df = docs.drop("shard").withColumn(
            "virtual_slot", virtual_slot(self.n_slots)
        )
        return slotted_df.join(broadcast(slot_map_df), "virtual_slot")

    def moves(self, old_version: int, new_version: int) -> DataFrame:
        """Return the slots reassigned between two versions: virtual_slot, from_shard, shard, slot_bytes."""
        old_map_df = self.versions.read(old_version).select(
            "virtual_slot", col("shard").alias("from_shard")
        )
        return old_map_df.join(self.versions.read(new_version), "virtual_slot").filter(
            "from_shard != shard"
        )

    def write(self, docs: DataFrame, path: str, version: int | None = None) -> None:
        """Write a new dataset partitioned by shard. Multiple tasks can write a shard, each with a range of slots."""
        sort_cols = "shard", "virtual_slot", "doc_id"
        sorted_df = (
            self.assign(docs, version)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        sorted_df.write.parquet(path, partitionBy="shard")


def assign_slots(
    slot_sizes: Sequence[int],
    n_shards: int,
    current: Sequence[int] | None = None,
    tolerance: float = 0.0,
) -> list[int]:
    """Return the shard assigned to each slot.

    The `current` map is returned unchanged if every shard is within `tolerance` of the mean load. Otherwise each shard
    keeps the slots that fit within that load, and the rest are assigned, largest first, to the least-loaded shard.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    target_load = sum(slot_sizes) / n_shards
    if (
        current
        and max(current) == n_shards - 1
        and np.allclose(np.bincount(current, slot_sizes), target_load, rtol=tolerance)
    ):
        return list(current)
    shards = list(current or [n_shards] * len(slot_sizes))
    loads = [0] * n_shards
    unassigned_slots = []
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        shard, size = shards[slot], slot_sizes[slot]
        if shard < n_shards and (
            loads[shard] + size <= target_load or not loads[shard] or not size
        ):
            loads[shard] += size
        elif size:
            unassigned_slots.append(slot)
        else:
            shards[slot] = slot % n_shards

    load_heap = sorted(zip(loads, range(n_shards)))
    for slot in unassigned_slots:
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], shards[slot]))
    return shards
