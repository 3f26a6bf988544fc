"""Shortest-pack-first packing of tokenised documents into training sequences (Krell et al. 2021).

Packs are planned from the length histogram, which has one entry per possible length regardless of corpus size. The
plan assigns a position to the n-th piece of each length, and pieces are matched to it by length and rank.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from gradeloom.llm.arrays import (
    iter_blocks,
    lengths_to_offsets,
    pack,
    concat_ranges,
    releasing,
)
from gradeloom.llm.staging import materialize_table
from gradeloom.llm.subwords import broadcast_encoder
from gradeloom.operators.distribution import join_lookup, create_local_dataframe
from gradeloom.operators.ordering import number_rows

CAPACITY = 4096
END_ID = 2
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_SCHEMA = "length long, first_rank long, n_pieces long, per_pack long, first_sequence long, first_offset long"


class Pattern(NamedTuple):
    """A layout shared by `n_packs` packs: (length, count) runs totalling `used` tokens per pack."""

    used: int
    runs: tuple[tuple[int, int], ...]
    n_packs: int

    def extended(self, length: int, n_pieces: int, n_packs: int) -> "Pattern":
        length_counts = Counter(dict(self.runs)) + Counter({length: n_pieces})
        return Pattern(
            self.used + length * n_pieces, tuple(length_counts.items()), n_packs
        )


def cut_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    eos_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and split it into pieces of `capacity` tokens plus any remainder.

    Returns one row per piece: doc_id, start, length, doc_tokens, ids (little-endian 32-bit). Null or empty text
    yields only `eos_id`. Duplicate rows, such as those from source mixing, each produce their own pieces.
    """
    get_encoder, _ = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @releasing
    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text"):
            ids, offsets = get_encoder().encode(block["text"], eos_id)
            n_pieces = -(-np.diff(offsets) // capacity)
            rows = np.repeat(np.arange(len(block)), n_pieces)
            starts = concat_ranges(0, n_pieces) * capacity
            doc_tokens = np.diff(offsets)[rows]
            lengths = np.minimum(doc_tokens - starts, capacity)
            columns = [
                block["doc_id"].take(rows),
                starts,
                lengths,
                doc_tokens,
                pack(ids, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_and_split, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add zero-based, contiguous `sequence_id` and `offset` columns to pieces with doc_id, start and length.

    Other columns pass through. The layout is independent of partitioning.
    """
    materialised = materialize_table(
        pieces.withColumn("_piece", monotonically_increasing_id())
    )
    metadata = materialised.select("_piece", "doc_id", "start", "length")
    # Group all oversized pieces into one bucket so the collected histogram is bounded for any input.
    histogram = dict(
        metadata.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    placements = create_local_dataframe(
        pieces.sparkSession,
        list(_places(plan_packs(histogram, capacity))),
        PLACEMENT_SCHEMA,
    )

    ranked = number_rows(metadata, ["length"], ["doc_id", "start", "_piece"], "rank")
    joined = join_lookup(ranked, placements, ["length"], ["_piece"]).withColumn(
        "nth", expr("rank - first_rank")
    )
    assignments = joined.filter("nth >= 0 AND nth < n_pieces").selectExpr(
        "_piece",
        "first_sequence + nth DIV per_pack AS sequence_id",
        "first_offset + nth % per_pack * length AS offset",
    )
    return (
        materialised.drop("sequence_id", "offset")
        .join(assignments, "_piece")
        .drop("_piece")
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, ids (padded to `capacity`), and doc_ids and lengths in piece order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Bin-pack pieces by descending length, adding to the shortest packs if they fit and opening new ones otherwise."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    pattern_heap: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if pattern_heap and pattern_heap[0].used + length <= capacity:
                pattern = heapq.heappop(pattern_heap)
                per_pack = 1
                n_packs = min(remaining, pattern.n_packs)
                if n_packs < pattern.n_packs:
                    heapq.heappush(
                        pattern_heap,
                        pattern._replace(n_packs=pattern.n_packs - n_packs),
                    )
            else:
                pattern = Pattern(0, (), 0)
                per_pack = min(remaining, capacity // length)
                n_packs = remaining // per_pack
            heapq.heappush(pattern_heap, pattern.extended(length, per_pack, n_packs))
            remaining -= per_pack * n_packs
    return sorted(pattern_heap, reverse=True)


def _places(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield one `PLACEMENT_SCHEMA` row for each run in each pattern. Ranks start at 1."""
    assigned_counts, first_sequence = Counter(), 0
    for _, runs, n_packs in patterns:
        offset = 0
        for length, per_pack in runs:
            yield length, assigned_counts[
                length
            ] + 1, per_pack * n_packs, per_pack, first_sequence, offset
            assigned_counts[length] += per_pack * n_packs
            offset += per_pack * length
        first_sequence += n_packs
