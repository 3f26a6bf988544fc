"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik 2006).

Within a size band, sets that meet the similarity threshold differ in at most k elements. Shingles are hashed into
more than k / 2 partitions of three cells each, and a set emits one signature for each pair of cells in a partition.
All three signatures of a partition can mismatch only if it contains at least two differences, so similar sets share
at least one signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from gradeloom.llm.arrays import (
    GOLDEN_RATIO,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    run_starts,
    mix64,
)
from gradeloom.llm.exchange import to_records

CELLS = 3
# Extra partitions guarantee several shared signatures, so a set's most frequent signatures can be pruned.
PARTITIONS_PER_DIFFERENCE = Fraction(3, 5)
# `slot` is 2 * partition index, plus 1 if the posting is for the size band above the set's own.
POSTING_DTYPE = np.dtype(
    [("signature", "<u8"), ("doc_id", "<i8"), ("size", "<u4"), ("slot", "<u4")]
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in a flat array, with per-text offsets.

    ASCII letters are lowercased. A text shorter than `shingle_size` words yields one shingle of all its words, and
    a text with no words yields none.
    """
    words, word_offsets = hash_words(texts)
    # Zero-pad each text so a short text's only shingle does not extend into the next text.
    padded = np.insert(words, np.repeat(word_offsets[1:], shingle_size), 0)
    n_starts = len(padded) - shingle_size + 1
    hashes = padded[:n_starts].copy()
    for shift in range(1, shingle_size):
        hashes *= GOLDEN_RATIO
        hashes += padded[shift : shift + n_starts]
    counts = np.maximum(
        np.diff(word_offsets) - shingle_size + 1, np.diff(word_offsets) > 0
    )
    shingles = mix64(
        hashes[
            concat_ranges(
                word_offsets[:-1] + shingle_size * np.arange(len(counts)), counts
            )
        ]
    )

    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_starts(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard `threshold`. Each pair is matched in the size band of its larger set."""

    threshold: Fraction

    def __post_init__(self):
        if not Fraction(1, 2) <= self.threshold < 1:
            raise ValueError("The threshold must be at least 0.5 and below 1.")

    def allowed_differences(self, size, other_size):
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator

    def expected_postings(self, n_sets: int, n_shingles: int) -> float:
        differences = self.allowed_differences(n_shingles, n_shingles) / self.threshold
        return float(2 * CELLS * (PARTITIONS_PER_DIFFERENCE * differences + 2 * n_sets))

    def postings(
        self,
        doc_ids: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
        band_offset: int,
    ) -> np.ndarray:
        """Build signature postings for each set in its own size band (`band_offset` 0) or the next band up (1)."""
        sizes = np.diff(offsets)
        band_limits = self._band_tops(sizes, band_offset)
        n_partitions = self._n_partitions(band_limits) * (sizes > 0)
        cell_offsets = lengths_to_offsets(n_partitions * CELLS)
        shingle_cells = (shingles >> 33).view(np.int64) * np.repeat(
            n_partitions * CELLS, sizes
        ) >> 31
        cell_hashes = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(
            cell_hashes, shingle_cells + np.repeat(cell_offsets[:-1], sizes), shingles
        )

        cell_hashes = cell_hashes.reshape(-1, CELLS)
        cell_pair_hashes = (sum(cell_hashes.T)[:, None] - cell_hashes).ravel()
        rows = np.repeat(np.arange(len(sizes)), n_partitions * CELLS)
        cell_ids = concat_ranges(0, n_partitions * CELLS)
        signatures = cell_pair_hashes + mix64(band_limits[rows] << 32 | cell_ids)
        return to_records(
            POSTING_DTYPE,
            signatures,
            doc_ids[rows],
            sizes[rows],
            cell_ids // CELLS * 2 + band_offset,
        )

    def needed(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        slots: np.ndarray,
        rarity: np.ndarray,
    ) -> np.ndarray:
        """Apply prefix filtering and return the indices of the postings needed to find all matches.

        For each input set, the input must include every signature that it shares with any other set.

        Consider the first signature, in `rarity` order, that a set shares with a match. All its earlier signatures,
        and those no other set shares, must mismatch. This implies one difference per affected partition, or two if
        the whole partition mismatches. Once the total exceeds the allowed differences, the rest can be pruned.
        """
        sizes = sizes.astype(np.int64)
        slots = slots.astype(np.int64)
        rarity = rarity.astype(np.int64)
        band_offset = slots & 1
        doc_band_key = np.unique(doc_ids, return_inverse=True)[1] * 2 + band_offset
        order = np.argsort(doc_band_key << 32 | rarity)
        doc_band_key = doc_band_key[order]
        sizes = sizes[order]
        slots = slots[order]
        band_offset = band_offset[order]

        partition_order = np.argsort(doc_band_key << 32 | slots, kind="stable")
        _, n_shared = run_bounds(
            run_starts(doc_band_key[partition_order], slots[partition_order])
        )
        reverse_rank = np.repeat(n_shared, n_shared) - concat_ranges(0, n_shared)
        # Additional differences needed for each signature to mismatch, given that all earlier ones do.
        cost = np.empty(len(order), np.int64)
        cost[partition_order] = (reverse_rank == 1) | (reverse_rank == CELLS)

        prefix_cost = lengths_to_offsets(cost)
        group_starts, counts = run_bounds(run_starts(doc_band_key))
        tie_starts, n_tied = run_bounds(run_starts(doc_band_key, rarity[order]))
        suffix_cost = np.repeat(prefix_cost[group_starts + counts], counts) - np.repeat(
            prefix_cost[tie_starts], n_tied
        )
        band_limits = self._band_tops(sizes, band_offset)
        max_match_size = np.minimum(
            band_limits, sizes * self.threshold.denominator // self.threshold.numerator
        )
        return order[
            2 * self._n_partitions(band_limits) - suffix_cost
            <= self.allowed_differences(sizes, max_match_size)
        ]

    def _n_partitions(self, band_limits: np.ndarray) -> np.ndarray:
        scale = PARTITIONS_PER_DIFFERENCE
        return (
            self.allowed_differences(band_limits, band_limits)
            * scale.numerator
            // scale.denominator
            + 2
        )

    def _band_tops(
        self, sizes: np.ndarray, band_offset: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum size in each set's own or next band. Similar sets are at most one band apart."""
        band_limits = [1, 2]
        max_size = sizes.max(initial=0)
        while band_limits[-2] < max_size:
            band_limits.append(math.floor((band_limits[-1] + 1) / self.threshold))
        return np.array(band_limits)[np.searchsorted(band_limits, sizes) + band_offset]
