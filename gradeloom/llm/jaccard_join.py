"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count the representatives' PartEnum signatures and keep only the rarest ones that each document needs.
3. For each kept signature, add the document to the candidate group of that signature's leader (the first document
   that has it). Every similar pair then shares a group.
4. Verify the candidate groups exactly; see the `circles` module.

Shingles are 64-bit hashes throughout, which is the only approximation.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, struct, when

from gradeloom.llm.arrays import (
    iter_blocks,
    find_sorted,
    lengths_to_offsets,
    pack,
    concat_ranges,
    releasing,
    run_bounds,
    run_starts,
    mix64,
)
from gradeloom.llm.circles import verify_candidate_groups
from gradeloom.llm.components import connected_components
from gradeloom.llm.exchange import Exchange, ShuffleConfig, find_hot_keys, to_records
from gradeloom.llm.partenum import POSTING_DTYPE, PartEnum, shingle_sets
from gradeloom.llm.staging import checkpoint_rows
from gradeloom.operators.distribution import broadcast_if_small, join_lookup

SHARED_POSTING_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("size", "<u4"),
        ("slot", "<u4"),
        ("rarity", "<u4"),
        ("leader", "<i8"),
    ]
)
MAX_DOC_FREQUENCY = 2**16 - 1
SHINGLE_BLOCK_BYTES = 2**19


class JaccardJoin:
    """Similarity self-join of a materialized table. The constructor computes `members`; the methods run the join.

    Documents with no words or a null id match nothing. Rows that share an id are treated as one document and
    should have the same text. `members` has one row per input row: doc_id, n_shingles, and `representative`,
    the smallest id with an identical shingle set.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tuning: ShuffleConfig = ShuffleConfig(),
    ):
        self._texts = docs.select(col("doc_id").cast("long"), "text")
        self._shingle_words = shingle_words
        self._scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
        self._tuning = tuning
        self.members = _collapse_exact_duplicates(self._texts, shingle_words)

    def links(self) -> DataFrame:
        """Return every similar pair of representatives as (a, b), with a < b."""
        return verify_candidate_groups(
            *self._circles, self._scheme, self._tuning, every_link=True
        ).distinct()

    def components(self) -> DataFrame:
        """Return one row per input row: doc_id, n_shingles, component_id (the smallest id in the component).

        Documents that are already known to be connected are not compared.
        """
        edges = checkpoint_rows(
            verify_candidate_groups(
                *self._circles, self._scheme, self._tuning, every_link=False
            )
        )
        roots = connected_components(edges).withColumnRenamed("node", "representative")
        with_roots = join_lookup(
            self.members, roots, ["representative"], ["doc_id"], "left"
        )
        return with_roots.select(
            "doc_id",
            "n_shingles",
            coalesce("root", "representative").alias("component_id"),
        )

    @cached_property
    def _circles(self) -> tuple[DataFrame, DataFrame]:
        """The candidate groups as (leader, doc_id), and the shingle sets of all documents in them."""
        duplicate_ids = self.members.filter("doc_id != representative").select("doc_id")
        representatives = self._texts.dropna().join(
            broadcast_if_small(duplicate_ids), "doc_id", "anti"
        )
        totals = (
            self.members.filter("doc_id = representative")
            .agg(count("*"), F.sum("n_shingles"))
            .first()
        )
        n_postings = self._scheme.expected_postings(totals[0], totals[1] or 0)
        groups = checkpoint_rows(
            _find_candidate_groups(
                representatives,
                self._shingle_words,
                self._scheme,
                n_postings,
                self._tuning,
            )
        )

        candidate_ids = groups.select(
            explode(array("leader", "doc_id")).alias("doc_id")
        )
        candidates = self._texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "semi"
        )
        return groups, checkpoint_rows(
            _compute_shingles(
                candidates.dropDuplicates(["doc_id"]), self._shingle_words
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group, unchanged. For repeated ids, keep a single row."""
    components = (
        JaccardJoin(docs, shingle_words, threshold)
        .components()
        .filter("doc_id IS NOT NULL")
    )
    doc_stats = components.groupBy("doc_id").agg(
        count("*").alias("n_rows"), F.min("component_id").alias("first")
    )
    duplicates = checkpoint_rows(
        doc_stats.filter("n_rows > 1 OR first != doc_id").select("doc_id", "first")
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(duplicates), "doc_id", "left"
    )
    deduped = joined.filter("first IS NULL")
    if not duplicates.filter("first = doc_id").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        deduped = deduped.union(
            joined.filter("first = doc_id")
            .withColumn("nth", row_number)
            .filter("nth = 1")
            .drop("nth")
        )
    return deduped.select("row.*")


def _collapse_exact_duplicates(texts: DataFrame, shingle_words: int) -> DataFrame:
    @releasing
    def hash_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text", SHINGLE_BLOCK_BYTES):
            shingles, offsets = shingle_sets(block["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) if a < b else None
                for a, b in pairwise(offsets.tolist())
            ]
            columns = [
                block["doc_id"],
                np.diff(offsets),
                pa.array(digests, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest"])

    hashed = checkpoint_rows(
        texts.mapInArrow(
            hash_shingle_sets, "doc_id long, n_shingles long, digest binary"
        )
    )
    digest_groups = (
        hashed.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    duplicate_groups = checkpoint_rows(digest_groups.filter("n > 1").drop("n"))
    representative = when(col("doc_id").isNotNull(), coalesce("first", "doc_id")).alias(
        "representative"
    )
    joined = join_lookup(hashed, duplicate_groups, ["digest"], ["doc_id"], "left")
    return checkpoint_rows(joined.select("doc_id", "n_shingles", representative))


def _compute_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    @releasing
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "text", SHINGLE_BLOCK_BYTES):
            packed_sets = pack(*shingle_sets(block["text"], shingle_words))
            yield pa.record_batch({"doc_id": block["doc_id"], "shingles": packed_sets})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles binary")


def _find_candidate_groups(
    texts: DataFrame,
    shingle_words: int,
    scheme: PartEnum,
    n_postings: float,
    tuning: ShuffleConfig,
) -> DataFrame:
    spark = texts.sparkSession

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in iter_blocks(batches, "text", SHINGLE_BLOCK_BYTES):
            sets = shingle_sets(block["text"], shingle_words)
            yield from (
                scheme.postings(block["doc_id"].to_numpy(), *sets, class_offset)
                for class_offset in (0, 1)
            )

    def extract_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (postings["signature"], postings["doc_id"])
            for postings in generate_postings(batches)
        )

    hot_keys = spark.sparkContext.broadcast(
        find_hot_keys(texts, extract_signatures, tuning)
    )

    def salt_hot_keys(postings: np.ndarray) -> np.ndarray:
        """Return shuffle keys with hot signatures salted. These need no counting, so can go to any partition."""
        keys = postings["signature"].copy()
        is_hot = find_sorted(hot_keys.value[0], keys) >= 0
        keys[is_hot] += mix64(postings["doc_id"][is_hot])
        return keys

    by_signature = Exchange.sized(
        spark, POSTING_DTYPE, salt_hot_keys, n_postings, tuning
    )
    by_document = Exchange.sized(
        spark,
        SHARED_POSTING_DTYPE,
        lambda shared: shared["doc_id"],
        n_postings / 2,
        tuning,
    )

    @releasing
    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = by_document.open(batches)
        selected = shared.take(
            scheme.needed(
                shared["doc_id"], shared["size"], shared["slot"], shared["rarity"]
            )
        )
        selected = selected.compress(selected["leader"] != selected["doc_id"])
        memberships = pa.table(
            {name: selected[name].copy() for name in ("leader", "doc_id")}
        )
        yield from memberships.group_by(
            ["leader", "doc_id"], use_threads=False
        ).aggregate([]).to_batches()

    postings = by_signature.deal(texts, generate_postings)
    shared = by_document.deal(
        postings,
        lambda batches: [
            find_shared_postings(by_signature.open(batches), *hot_keys.value)
        ],
    )
    return shared.mapInArrow(assign_groups, "leader long, doc_id long")


def find_shared_postings(
    postings: np.ndarray, hot_signatures: np.ndarray, hot_leaders: np.ndarray
) -> np.ndarray:
    """Return the postings of signatures shared by multiple documents, each with its rarity and leader."""
    signatures = postings["signature"].copy()
    order = np.argsort(signatures)
    signatures = signatures[order]
    starts, doc_counts = run_bounds(run_starts(signatures))
    hot_index = find_sorted(hot_signatures, signatures[starts])
    is_shared = (doc_counts > 1) | (hot_index >= 0)
    starts = starts[is_shared]
    doc_counts = doc_counts[is_shared]
    hot_index = hot_index[is_shared]

    shared = postings.take(order[concat_ranges(starts, doc_counts)])
    leaders = np.minimum.reduceat(shared["doc_id"], lengths_to_offsets(doc_counts)[:-1])
    leaders[hot_index >= 0] = hot_leaders[hot_index[hot_index >= 0]]
    frequency = np.where(
        hot_index >= 0, MAX_DOC_FREQUENCY, np.minimum(doc_counts, MAX_DOC_FREQUENCY)
    )
    rarity = frequency << 16 | (signatures[starts] & np.uint64(0xFFFF)).astype(np.int64)
    rarity = rarity.repeat(doc_counts)
    leaders = leaders.repeat(doc_counts)
    return to_records(
        SHARED_POSTING_DTYPE,
        shared["doc_id"],
        shared["size"],
        shared["slot"],
        rarity,
        leaders,
    )
