"""Exact near-duplicate search over embeddings, tiled along their principal components.

Unit vectors are rotated so that the highest-energy dimensions come first, sorted by their leading coordinates and
split into fixed-size tiles. Two tiles are compared only if their bounding boxes are close enough to contain a match.
Dot products are then accumulated a few dimensions at a time. The remainder is bounded by the product of the suffix
norms, so a vector is pruned as soon as none of its pairs can reach the threshold.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    md5,
    sequence,
    size,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gradeloom.functions.batches import matrix_to_vectors
from gradeloom.llm.components import connected_components, merge_labels
from gradeloom.llm.staging import checkpoint_rows
from gradeloom.operators.distribution import join_lookup
from gradeloom.operators.ordering import number_rows
from gradeloom.operators.partials import (
    Partial,
    add_arrays,
    map_to_partials,
    merge_partials,
)

THRESHOLD = 0.95
TILE_VALUES = 2**18
MAX_DIMENSIONS = 4096
BOX_DIMENSIONS = 4
STAGES = 4
BLOCK_ROWS = 512
# Rounding tolerance for the bounds, which are computed in single precision.
MARGIN = 1e-3


def cosine_duplicates(
    vectors: DataFrame, threshold: float = THRESHOLD, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Match all (vec_id, embedding) rows whose double-precision cosine similarity is at least `threshold`.

    Returns one row per input row: vec_id, n_links, component_id (the smallest id in the connected component) and
    kept. A vector matches nothing if it or its id is null, if it is empty or zero, or if it contains a null or
    non-finite value. Vectors of different lengths never match. Identical vectors, as in duplicate rows, always
    match and are deduplicated before comparison.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    digest = when(is_valid, unhex(md5(embedding.cast("string"))))
    hashed = vectors.select(
        col("vec_id").cast("long"), digest.alias("digest"), "embedding"
    )
    by_digest = hashed.dropna(subset="digest").groupBy("digest")
    distinct_vectors = checkpoint_rows(
        by_digest.agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first(embedding).alias("embedding"),
        )
    )

    tile_matches = checkpoint_rows(
        _compare_tiles(distinct_vectors.drop("digest"), threshold, tile_values)
    )
    roots = connected_components(
        tile_matches.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    degrees = tile_matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    results = distinct_vectors.join(degrees, "node", "left").join(roots, "node", "left")
    results = results.selectExpr(
        "digest",
        "zeroifnull(n_links) + copies - 1 AS n_links",
        "nvl(root, node) AS root",
    )

    duplicates = checkpoint_rows(results.filter("n_links > 0"))
    joined = join_lookup(
        hashed.drop("embedding"), duplicates, ["digest"], ["vec_id"], "left"
    )
    component_id = coalesce("root", "vec_id")
    return joined.select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


class Tile:
    """The vectors of one tile, both in their original basis and as rotated unit vectors."""

    def __init__(self, members: pa.StructArray, axes: np.ndarray):
        self.nodes = members.field("node").to_numpy()
        self.copies = members.field("copies").to_numpy()
        self.lengths = members.field("embedding").value_lengths().to_numpy()
        self.vectors = _scaled_matrix(members.field("embedding"), len(axes))
        self.norms = np.linalg.norm(self.vectors, axis=1)
        rotated = (self.vectors @ axes / self.norms[:, None]).astype(np.float32)
        stage_bounds = list(
            pairwise(np.linspace(0, len(axes), STAGES + 1).round().astype(int))
        )
        self.stages = [
            np.ascontiguousarray(rotated[:, start:stop]) for start, stop in stage_bounds
        ]
        self.suffix_norms = [
            np.linalg.norm(rotated[:, stop:], axis=1) for _, stop in stage_bounds
        ]

    def links_with(
        self, other: "Tile", threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matches per block as (indices in self, indices in other). A self-join yields each pair once."""
        for rows, columns in product(self._blocks(), other._blocks()):
            if other is self and rows[0] > columns[0]:
                continue
            rows, columns = self._survivors(rows, other, columns, threshold)
            cosines = (
                self.vectors[rows]
                @ other.vectors[columns].T
                / np.outer(self.norms[rows], other.norms[columns])
            )
            is_match = (cosines >= threshold) & (
                self.lengths[rows, None] == other.lengths[columns]
            )
            row, column = np.nonzero(
                is_match & (rows[:, None] < columns) if other is self else is_match
            )
            if len(row):
                yield rows[row], columns[column]

    def _blocks(self) -> list[np.ndarray]:
        return np.array_split(
            np.arange(len(self.nodes)), math.ceil(len(self.nodes) / BLOCK_ROWS)
        )

    def _survivors(
        self, rows: np.ndarray, other: "Tile", columns: np.ndarray, threshold: float
    ) -> tuple:
        partial_dots = np.zeros((len(rows), len(columns)), np.float32)
        for stage in range(STAGES):
            partial_dots += self.stages[stage][rows] @ other.stages[stage][columns].T
            upper_bound = partial_dots + np.outer(
                self.suffix_norms[stage][rows], other.suffix_norms[stage][columns]
            )
            is_candidate = upper_bound >= threshold - MARGIN
            row_mask = is_candidate.any(1)
            column_mask = is_candidate.any(0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            partial_dots = partial_dots[row_mask][:, column_mask]
            if not len(rows):
                break
        return rows, columns


def _compare_tiles(vectors: DataFrame, threshold: float, tile_values: int) -> DataFrame:
    """Return (node, n_links, root) per matched vector and tile pair. The count and root are local to that pair."""
    n_dims = max(vectors.agg(F.max(size("embedding"))).first()[0] or 0, BOX_DIMENSIONS)
    if n_dims > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors can have at most {MAX_DIMENSIONS} dimensions, as their rotation is broadcast."
        )
    axes = vectors.sparkSession.sparkContext.broadcast(_principal_axes(vectors, n_dims))

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            _unit_matrix(embeddings, n_dims) @ axes.value[:, :BOX_DIMENSIONS]
        )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["first"], batch["second"]):
                tile = Tile(left.values, axes.value)
                yield _summarise_tile_links(
                    tile,
                    Tile(right.values, axes.value) if right.is_valid else tile,
                    threshold,
                )

    # Maximum Euclidean distance between matching unit vectors.
    radius = math.sqrt(max(2 - 2 * threshold, 0)) + MARGIN
    tiles = checkpoint_rows(
        _assign_tiles(
            vectors.withColumn("lead", project("embedding")),
            radius,
            max(tile_values // n_dims, 1),
        )
    )
    pairs = _find_candidate_tile_pairs(tiles.drop("members"), radius).join(
        tiles.selectExpr("tile", "members AS first"), "tile"
    )
    pairs = pairs.join(tiles.selectExpr("tile AS other", "members"), "other")
    pair_members = pairs.selectExpr(
        "first", "IF(other != tile, members, NULL) AS second"
    )
    return pair_members.mapInArrow(
        compare_tile_pairs, "node long, n_links long, root long"
    )


def _principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue."""

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Partial]:
        n, total = 0, np.zeros((n_dims, n_dims))
        for batch in batches:
            unit_vectors = _unit_matrix(batch["embedding"], n_dims)
            n = n + len(unit_vectors)
            total = total + unit_vectors.T @ unit_vectors
        yield (), n, total.tobytes()

    partials = map_to_partials(
        vectors.select("embedding"), StructType(), accumulate_moments
    )
    merged = merge_partials(
        partials, add_arrays(np.float64), vectors.rdd.getNumPartitions()
    ).first()
    second_moments = (
        np.frombuffer(merged.state).reshape(n_dims, n_dims)
        if merged
        else np.eye(n_dims)
    )
    return np.linalg.eigh(second_moments).eigenvectors[:, ::-1].copy()


def _assign_tiles(projected: DataFrame, radius: float, tile_size: int) -> DataFrame:
    """Tile vectors by rank in a grid of their leading coordinates, so dense regions are split across many tiles."""
    coords = [col("lead")[axis] for axis in range(BOX_DIMENSIONS)]
    ranked = number_rows(
        projected,
        [],
        [*(floor(coord / radius) for coord in coords[:-1]), coords[-1], "node"],
        "rank",
    )
    return ranked.groupBy(expr(f"(rank - 1) DIV {tile_size}").alias("tile")).agg(
        array(*map(F.min, coords)).alias("low"),
        array(*map(F.max, coords)).alias("high"),
        collect_list(struct("node", "copies", "embedding")).alias("members"),
    )


def _find_candidate_tile_pairs(boxes: DataFrame, radius: float) -> DataFrame:
    """Return the pairs (tile, other), with tile <= other, whose bounding boxes are within `radius`."""
    # The first axis has 2 / radius bins. A tile can only match up to one bin past its last.
    bin_last_tiles = (
        boxes.groupBy(floor(col("low")[0] / radius)).agg(F.max("tile")).collect()
    )
    max_bin = floor(col("high")[0] / radius) + 1
    max_tile = array_max(
        array(
            "tile",
            *(when(max_bin >= bin_id, tile_id) for bin_id, tile_id in bin_last_tiles),
        )
    )
    candidates = boxes.withColumn("other", explode(sequence("tile", max_tile)))
    pairs = candidates.join(boxes.toDF("other", "other_low", "other_high"), "other")
    gap_template = "greatest(low[{0}] - other_high[{0}], other_low[{0}] - high[{0}], 0)"
    gaps = (expr(gap_template.format(axis)) for axis in range(BOX_DIMENSIONS))
    return pairs.filter(sum(gap * gap for gap in gaps) <= radius**2).select(
        "tile", "other"
    )


def _summarise_tile_links(left: Tile, right: Tile, threshold: float) -> pa.RecordBatch:
    """Aggregate two tiles' matches to a count and a root per vector, to avoid emitting all pairs of a dense group."""
    offset = 0 if right is left else len(left.nodes)
    nodes = np.concatenate([left.nodes[:offset], right.nodes])
    n_links = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for rows, columns in left.links_with(right, threshold):
        np.add.at(n_links, rows, right.copies[columns])
        np.add.at(n_links, columns + offset, left.copies[rows])
        labels = merge_labels(labels, rows, columns + offset)
    return pa.record_batch(
        {"node": nodes, "n_links": n_links, "root": nodes[labels]}
    ).filter(n_links > 0)


def _scaled_matrix(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    """Return the vectors as zero-padded doubles, scaled by powers of two so that squaring cannot overflow."""
    matrix = np.zeros((len(embeddings), n_dims))
    matrix[np.arange(n_dims) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _unit_matrix(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = _scaled_matrix(embeddings, n_dims)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
