"""Nearest-neighbour search by cosine similarity over a table of (word, vector). Zero vectors are excluded
because their cosine similarity is undefined."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from gradeloom.functions.batches import runs, matrix_to_vectors, vectors_to_matrix
from gradeloom.functions.numeric import is_nonzero
from gradeloom.operators.distribution import (
    estimate_parallelism,
    create_local_dataframe,
)
from gradeloom.operators.ordering import top_rows
from gradeloom.operators.partials import (
    Partial,
    add_arrays,
    map_to_partials,
    merge_partials,
)
from gradeloom.sources.storage import cut_lineage

CLUSTERING_PASSES = 3
BLOCK_WORDS = 1_024
SHELF_WORDS = 65_536
CALIBRATION_WORDS = 400
MATCH_SCHEMA = "word string, neighbour string, cosine double, cell int"


def find_nearest_words(vectors: DataFrame, word: str, k: int = 5) -> DataFrame:
    """Return (place, word, cosine) for the exact `k` nearest other words to `word`; empty if it has no vector."""
    nonzero = vectors.filter(is_nonzero("vector"))
    query = nonzero.filter(col("word") == word).first()
    if query is None:
        return create_local_dataframe(
            vectors.sparkSession, [], "place int, word string, cosine double"
        )
    unit_query = np.array(query.vector) / np.linalg.norm(query.vector)

    @arrow_udf("double")
    def cosine(batch: pa.Array) -> pa.Array:
        # Sum row by row so identical vectors tie exactly, regardless of their position in the batch.
        return pa.array(np.clip((_unit_rows(batch) * unit_query).sum(axis=1), -1, 1))

    candidates = nonzero.filter(col("word") != word).select(
        "word", cosine("vector").alias("cosine")
    )
    return top_rows(candidates, [], [desc("cosine"), "word"], k).select(
        "place", "word", "cosine"
    )


def all_neighbours(
    vectors: DataFrame, k: int = 5, recall: float = 0.96, seed: int = 42
) -> DataFrame:
    """Return (word, place, neighbour, cosine) for the approximate `k` nearest neighbours of every word.

    Uses an inverted file (IVF) index: vectors are clustered into cells, and each word is compared only with the
    other words in its closest cells (Jégou, Douze and Schmid 2011). The number of cells to probe is calibrated
    on a random sample of words to reach the target `recall`. Cosine similarities are exact.
    """
    nonzero = vectors.filter(is_nonzero("vector")).selectExpr(
        "word", "vector", "struct(xxhash64(vector), xxhash64(0, vector)) AS fingerprint"
    )
    # Indexing k + 1 words per distinct vector is enough; any further duplicates take their neighbours from these.
    indexed = cut_lineage(top_rows(nonzero, ["fingerprint"], ["word"], k + 1))
    representatives = indexed.filter(col("place") <= k).selectExpr(
        "fingerprint", "place", "word AS neighbour"
    )
    duplicates = nonzero.join(indexed, "word", "left_anti").join(
        representatives, "fingerprint"
    )
    duplicate_matches = duplicates.selectExpr(
        "word", "place", "neighbour", "double(1) AS cosine"
    )

    n_words = indexed.count()
    if n_words < 2:
        return duplicate_matches
    matches = _search_cells(indexed.select("word", "vector"), n_words, k, recall, seed)
    return (
        _top_matches(matches, k)
        .select(duplicate_matches.columns)
        .union(duplicate_matches)
    )


def _top_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_rows(matches, ["word"], [desc("cosine"), "neighbour"], k)


def _search_cells(
    vectors: DataFrame, n_words: int, k: int, recall: float, seed: int
) -> DataFrame:
    """Find each word's top `k` matches in every block of its closest cells."""
    centroids = _fit_centroids(vectors, n_words, seed)
    candidates = cut_lineage(
        vectors.withColumn("cell", _closest_cells(centroids, 1)[0])
    )
    cell_sizes = np.zeros(len(centroids), int)
    for cell, size in candidates.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    min_probes = int(np.searchsorted(np.cumsum(np.sort(cell_sizes)), k + 1)) + 1
    n_probes = max(
        min_probes, _calibrate_probe_count(candidates, centroids, k, recall, seed)
    )

    return _search_shards(
        candidates,
        vectors.withColumn("cells", _closest_cells(centroids, n_probes)),
        cell_sizes,
        k,
    )


def _search_shards(
    candidates: DataFrame, queries: DataFrame, cell_sizes: np.ndarray, k: int
) -> DataFrame:
    """Compare each query with the candidates in its `cells`.

    Cells are packed consecutively into shards (the `shelf` column) of about `SHELF_WORDS` words, so nearby cells
    share a shard and large cells span several. Each query vector is shuffled once per shard, regardless of how many
    cells it probes there. A salt (the `lane` column) spreads each shard's queries across tasks.
    """
    end_offsets = np.cumsum(cell_sizes)
    first_shards = (end_offsets - cell_sizes) // SHELF_WORDS
    spans = np.maximum((end_offsets - 1) // SHELF_WORDS - first_shards + 1, 1)
    n_salts = max(
        int(spans.max()),
        estimate_parallelism(candidates.sparkSession)
        // math.ceil(end_offsets[-1] / SHELF_WORDS),
    )
    first_shard_by_cell = lit(first_shards.astype(np.int32))
    span_by_cell = lit(spans.astype(np.int32))

    def get_shards(cell: Column) -> Column:
        return sequence(
            first_shard_by_cell[cell],
            first_shard_by_cell[cell] + span_by_cell[cell] - 1,
        )

    query_cols = {"asks": lit(True), "lane": pmod(F.hash("word"), n_salts)}
    probed_shard = explode(array_distinct(flatten(transform("cells", get_shards))))
    queries = queries.withColumns(query_cols).withColumn("shelf", probed_shard)
    queries = queries.withColumn(
        "cells",
        F.filter("cells", lambda c: array_contains(get_shards(c), col("shelf"))),
    )
    assigned_shard = first_shard_by_cell[col("cell")] + pmod(
        F.hash("word"), span_by_cell[col("cell")]
    )
    candidates = candidates.withColumns({"asks": lit(False), "shelf": assigned_shard})
    candidates = candidates.withColumn(
        "lane", expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    keys = ["shelf", "lane"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group_batches in runs(batches, keys):
            candidate_batches = []
            for batch in group_batches:
                n_candidates = batch["asks"].false_count
                candidate_batches.append(batch[:n_candidates])
                if n_candidates < batch.num_rows:
                    candidate_batches = [pa.concat_batches(candidate_batches)]
                    yield from _probe_shard(
                        batch[n_candidates:], candidate_batches[0], k
                    )

    combined = candidates.unionByName(queries, allowMissingColumns=True)
    return (
        combined.repartition(*keys)
        .sortWithinPartitions(*keys, "asks", "cell")
        .mapInArrow(search, MATCH_SCHEMA)
    )


def _probe_shard(
    queries: pa.RecordBatch, shelf: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top matches per block of the cells it probes. The shard, `shelf`, must be sorted by cell."""
    probed_cells = queries["cells"].flatten().to_numpy()
    query_idx = queries["cells"].value_parent_indices().to_numpy()
    cells, starts, sizes = np.unique(
        shelf["cell"].to_numpy(), return_index=True, return_counts=True
    )
    for cell, start, stop in zip(cells, starts, starts + sizes):
        if len(
            cell_queries := queries.select(["word", "vector"]).take(
                query_idx[probed_cells == cell]
            )
        ):
            for block_start in range(start, stop, BLOCK_WORDS):
                yield _best_matches(
                    cell_queries,
                    shelf[block_start : min(block_start + BLOCK_WORDS, stop)],
                    k,
                )


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids so that nearby ones are adjacent, by recursive bisection along a direction of high spread."""
    if len(centroids) <= 2:
        return centroids
    pivot_a = centroids[(centroids @ centroids[0]).argmin()]
    pivot_b = centroids[(centroids @ pivot_a).argmin()]
    halves = np.array_split(
        centroids[np.argsort(centroids @ (pivot_a - pivot_b), kind="stable")], 2
    )
    return np.concatenate([_order_by_proximity(half) for half in halves])


def _fit_centroids(vectors: DataFrame, n_words: int, seed: int) -> np.ndarray:
    """Fit spherical k-means centroids, initialised from randomly sampled words.

    Spark ML's implementation fails when there are fewer distinct points than centroids. Cell count and cell size
    both grow with the square root of the vocabulary size: a billion words give about 63,000 centroids.
    """
    centroids = _unit_rows(
        _sample_words(vectors, math.ceil(2 * math.sqrt(n_words)), seed)["vector"]
    )

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[Partial]:
        counts = np.zeros(len(centroids), int)
        sums = np.zeros_like(centroids)
        for block in (block for batch in batches for block in _blocks(batch["vector"])):
            unit_vectors = _unit_rows(block)
            cells = (unit_vectors @ centroids.T).argmax(axis=1)
            np.add.at(counts, cells, 1)
            np.add.at(sums, cells, unit_vectors)
        return (
            ((cell,), counts[cell], sums[cell].tobytes())
            for cell in np.flatnonzero(counts)
        )

    for _ in range(CLUSTERING_PASSES):
        partials = map_to_partials(
            vectors, StructType().add("cell", "long"), sum_by_cell
        )
        for cell, _, state in merge_partials(
            partials, add_arrays(np.float64)
        ).collect():
            vector_sum = np.frombuffer(state)
            centroids[cell] = vector_sum / (np.linalg.norm(vector_sum) or 1)
    return _order_by_proximity(centroids)


def _sample_words(vectors: DataFrame, count: int, seed: int) -> pa.RecordBatch:
    sample = vectors.orderBy(xxhash64("word", lit(seed))).limit(count)
    return pa.concat_batches(sample.toArrow().to_batches())


def _closest_cells(centroids: np.ndarray, count: int) -> Column:
    @arrow_udf("array<int>")
    def find_closest(batch: pa.Array) -> pa.Array:
        top_cells = [
            _cell_order(block, centroids)[:, :count].astype(np.int32)
            for block in _blocks(batch)
        ]
        return matrix_to_vectors(np.concatenate(top_cells))

    return find_closest("vector")


def _blocks(vectors: pa.ListArray) -> Iterator[pa.ListArray]:
    """Split vectors into blocks small enough to compare with all centroids in memory."""
    return (
        vectors.slice(start, CALIBRATION_WORDS)
        for start in range(0, len(vectors), CALIBRATION_WORDS)
    )


def _cell_order(vectors: pa.ListArray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(
        -(vectors_to_matrix(vectors) @ centroids.T), axis=1, kind="stable"
    )


def _calibrate_probe_count(
    candidates: DataFrame, centroids: np.ndarray, k: int, recall: float, seed: int
) -> int:
    """Estimate how many cells to probe to reach `recall`, using exact search on a bounded sample of words."""
    sample = _sample_words(candidates, CALIBRATION_WORDS, seed + 1)
    matches = candidates.mapInArrow(
        lambda batches: (_best_matches(sample, b, k) for b in batches), MATCH_SCHEMA
    )
    ground_truth = _top_matches(matches, k).select("word", "cell").collect()
    cell_ranks = dict(
        zip(
            sample["word"].to_pylist(),
            _cell_order(sample["vector"], centroids).argsort(axis=1),
        )
    )
    return (
        int(
            np.quantile(
                [cell_ranks[word][cell] for word, cell in ground_truth],
                recall,
                method="higher",
            )
        )
        + 1
    )


def _unit_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors_to_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _best_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return `MATCH_SCHEMA` rows that include each query's `k` nearest candidates, excluding self-matches."""
    cosines = _unit_rows(queries["vector"]) @ _unit_rows(candidates["vector"]).T
    top_n = min(k + 1, candidates.num_rows)
    candidate_idx = np.argpartition(cosines, -top_n, axis=1)[:, -top_n:].ravel()
    query_idx = np.repeat(np.arange(queries.num_rows), top_n)
    matches = pa.record_batch(
        {
            "word": queries["word"].take(query_idx),
            "neighbour": candidates["word"].take(candidate_idx),
            "cosine": np.clip(cosines[query_idx, candidate_idx], -1, 1),
            "cell": candidates["cell"].take(candidate_idx),
        }
    )
    return matches.filter(pc.not_equal(matches["word"], matches["neighbour"]))
