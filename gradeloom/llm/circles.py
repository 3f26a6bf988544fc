"""Exact Jaccard verification of candidate groups: a leader and the documents that share a signature with it.

Every member is first compared with its leader, which resolves a group of near-duplicates in linear time. Each
member is then encoded as its symmetric difference from the leader, which preserves the distances between members.
Members that did not match the leader are compared with all others using matrix products over tiles of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from gradeloom.functions.batches import runs
from gradeloom.llm.arrays import (
    iter_blocks,
    lengths_to_offsets,
    pack,
    concat_ranges,
    releasing,
    slice_by_weight,
    unpack,
)
from gradeloom.llm.components import spanning_stars
from gradeloom.llm.exchange import ShuffleConfig
from gradeloom.llm.partenum import PartEnum
from gradeloom.llm.staging import checkpoint_rows
from gradeloom.operators.distribution import estimate_parallelism, join_lookup

# Per-member overhead added to its shingle bytes. A block is 1/8 of a bucket, so this caps it at 1,024 members.
MEMBER_BYTES = 4096
MEMBERS_PER_SALT = 256
COLUMNS_PER_CHUNK = 2048
PAIRS_PER_CHUNK = 2**20
TILE_KEYS = ("leader", "row_block", "column_block")


def verify_candidate_groups(
    groups: DataFrame,
    shingle_sets: DataFrame,
    scheme: PartEnum,
    tuning: ShuffleConfig,
    every_link: bool,
) -> DataFrame:
    """Return edges (a, b), with a < b, between similar documents in each candidate group.

    Takes materialized `groups` (leader, doc_id) and their `shingle_sets` (doc_id, shingles). Unless `every_link`
    is set, only enough edges are returned to preserve the connected components.
    """
    compared = checkpoint_rows(_compare_to_leaders(groups, shingle_sets, scheme))
    leader_edges = compared.filter("linked").selectExpr(
        "least(leader, doc_id) AS a", "greatest(leader, doc_id) AS b"
    )
    members = compared.withColumn("open", lit(every_link) | ~col("linked"))

    @releasing
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in runs(batches, TILE_KEYS):
            tile = pa.concat_batches(list(parts))
            rows = tile.filter(tile["is_row"])
            columns = tile.filter(pc.invert(tile["is_row"]))
            a, b = _similar_pairs(rows, columns, scheme)
            a, b = (a, b) if every_link else spanning_stars(a, b)
            if len(a):
                yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return leader_edges.union(
        _build_tiles(members, tuning).mapInArrow(compare_tiles, "a long, b long")
    )


def _compare_to_leaders(
    groups: DataFrame, shingle_sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    @releasing
    def compute_diffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches, "shingles"):
            doc_shingles, doc_offsets = unpack(batch["shingles"], np.uint64)
            leader_shingles, leader_offsets = unpack(batch["leading"], np.uint64)
            pairs = zip(
                np.split(doc_shingles, doc_offsets[1:-1]),
                np.split(leader_shingles, leader_offsets[1:-1]),
            )
            differences = [
                np.setxor1d(doc_set, leader_set, assume_unique=True)
                for doc_set, leader_set in pairs
            ]
            distances = np.array([len(difference) for difference in differences])
            sizes = np.diff(doc_offsets)
            is_similar = distances <= scheme.allowed_differences(
                sizes, np.diff(leader_offsets)
            )
            packed = pack(np.concatenate(differences), lengths_to_offsets(distances))
            columns = [batch["leader"], batch["doc_id"], sizes, is_similar, packed]
            yield pa.record_batch(
                columns, ["leader", "doc_id", "size", "linked", "difference"]
            )

    # Salt the join to spread large groups across tasks. The leader's shingle set is replicated once per salt.
    group_sizes = checkpoint_rows(groups.groupBy("leader").count())
    salt = pmod(xxhash64("doc_id"), ceil(col("count") / MEMBERS_PER_SALT))
    salted = join_lookup(groups, group_sizes, ["leader"], ["doc_id"]).select(
        "leader", "doc_id", salt.alias("salt")
    )
    salts = sequence(lit(0), ceil(col("count") / MEMBERS_PER_SALT) - 1)
    leaders = group_sizes.join(
        shingle_sets.toDF("leader", "leading"), "leader"
    ).withColumn("salt", explode(salts))
    paired = salted.join(shingle_sets, "doc_id").join(leaders, ["leader", "salt"])
    return paired.mapInArrow(
        compute_diffs,
        "leader long, doc_id long, size long, linked boolean, difference binary",
    )


def _build_tiles(members: DataFrame, tuning: ShuffleConfig) -> DataFrame:
    """Pair each row block of a group's `open` (unresolved) members with each column block of all its members."""
    weight = (length("difference") + MEMBER_BYTES) / (tuning.bucket_bytes / 8)
    shapes = members.groupBy("leader").agg(
        count("*").alias("n"),
        ceil(F.sum(when(col("open"), weight))).alias("n_row_blocks"),
        ceil(F.sum(weight)).alias("n_column_blocks"),
    )
    joined = join_lookup(
        members,
        checkpoint_rows(shapes.filter("n > 1 AND n_row_blocks > 0")),
        ["leader"],
        ["doc_id"],
    )

    def assign_tiles(
        is_row: bool, n_blocks_col: str, n_other_blocks_col: str
    ) -> Column:
        def build_assignment(other_block: Column) -> Column:
            block = pmod(xxhash64("doc_id"), col(n_blocks_col))
            row, column = (block, other_block) if is_row else (other_block, block)
            return struct(
                row.alias("row_block"),
                column.alias("column_block"),
                lit(is_row).alias("is_row"),
            )

        return transform(
            sequence(lit(0), col(n_other_blocks_col) - 1), build_assignment
        )

    as_row = assign_tiles(True, "n_row_blocks", "n_column_blocks")
    as_column = assign_tiles(False, "n_column_blocks", "n_row_blocks")
    assignments = when(col("open"), concat(as_row, as_column)).otherwise(as_column)
    tiled = joined.select("leader", "doc_id", "size", "difference", inline(assignments))
    return tiled.repartition(
        estimate_parallelism(members.sparkSession), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS)


def _similar_pairs(
    rows: pa.RecordBatch, columns: pa.RecordBatch, scheme: PartEnum
) -> tuple[np.ndarray, np.ndarray]:
    left = unpack(rows["difference"], np.uint64)
    right = unpack(columns["difference"], np.uint64)
    distances = (
        np.diff(left[1])[:, None]
        + np.diff(right[1])
        - 2 * _intersection_sizes(left, right)
    )
    max_distances = scheme.allowed_differences(
        rows["size"].to_numpy()[:, None], columns["size"].to_numpy()
    )
    row, column = np.nonzero(distances <= max_distances)
    a = rows["doc_id"].to_numpy()[row]
    b = columns["doc_id"].to_numpy()[column]
    return a[a != b], b[a != b]


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets, given as (elements, offsets).

    Elements shared by many pairs are counted with matrix products; the rest are counted pair by pair.
    """
    shape = len(left[1]) - 1, len(right[1]) - 1
    elements, codes = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    sides = [
        (np.repeat(np.arange(n), np.diff(offsets)), side_codes)
        for n, (_, offsets), side_codes in zip(
            shape, (left, right), np.split(codes, [len(left[0])])
        )
    ]
    (left_set_ids, left_codes), (right_set_ids, right_codes) = sides
    left_counts, right_counts = (
        np.bincount(side_codes, minlength=len(elements)) for _, side_codes in sides
    )
    is_frequent = left_counts * right_counts > max(16, shape[0] * shape[1] // 1024)

    overlaps = np.zeros(shape, np.int64)
    postings = right_set_ids[np.argsort(right_codes)]
    posting_offsets = lengths_to_offsets(right_counts)
    n_matches = np.where(is_frequent, 0, right_counts)[left_codes]
    for chunk in slice_by_weight(n_matches, PAIRS_PER_CHUNK):
        matches = postings[
            concat_ranges(posting_offsets[left_codes[chunk]], n_matches[chunk])
        ]
        np.add.at(
            overlaps.ravel(),
            np.repeat(left_set_ids[chunk] * shape[1], n_matches[chunk]) + matches,
            1,
        )

    code_to_column = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    n_columns = int(is_frequent.sum())
    for start in range(0, n_columns, COLUMNS_PER_CHUNK):
        width = min(COLUMNS_PER_CHUNK, n_columns - start)
        matrices = [np.zeros((n, width), np.float32) for n in shape]
        for matrix, (set_ids, side_codes) in zip(matrices, sides):
            in_chunk = (code_to_column[side_codes] >= start) & (
                code_to_column[side_codes] < start + width
            )
            matrix[set_ids[in_chunk], code_to_column[side_codes[in_chunk]] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
