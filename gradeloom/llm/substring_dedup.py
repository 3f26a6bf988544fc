"""Exact substring deduplication: remove passages that occur in an earlier document (Lee et al. 2022).

The shuffle is the first pass of a radix sort of all suffixes, and each task runs the remaining passes on its bucket;
see `suffix_sort`. Duplicates are then repartitioned by document, merged into spans and removed from the text.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from gradeloom.llm.arrays import (
    BLOCK_BYTES,
    iter_blocks,
    find_sorted,
    pack,
    releasing,
    run_starts,
    unpack,
)
from gradeloom.llm.exchange import (
    Exchange,
    ShuffleConfig,
    concatenate,
    find_hot_keys,
    buffer_arrays,
)
from gradeloom.llm.staging import checkpoint_rows
from gradeloom.llm.suffix_sort import SPAN_DTYPE, SuffixSorter
from gradeloom.operators.distribution import broadcast_if_small

WINDOW_BYTES = 50


def repeated_spans(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    n_waves: int = 2,
    tuning: ShuffleConfig = ShuffleConfig(),
) -> DataFrame:
    """Find the spans covered by substrings of `window_bytes` bytes that also occur under a smaller doc_id.

    Returns one row per affected document: doc_id and `spans`, the start and stop of each maximal span in order, as
    little-endian 32-bit byte offsets. Matching uses the original input and ignores repeats within a single document.
    Rows with a null id are skipped. Rows that share an id count as one document and should have the same text.

    Shuffling all suffixes takes about 2.5 times the size of the text. They are sorted in `n_waves` waves, each
    covering a subset of the anchors, which reduces peak disk usage at the cost of one scan per wave.
    """
    spark = docs.sparkSession
    sorter = SuffixSorter(window_bytes)
    texts_df = docs.select(col("doc_id").cast("long"), "text").dropna()

    def iter_anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (sorter.keys(segments), segments["doc_id"])
            for segments in _iter_segments(batches, sorter)
        )

    hot_anchors = spark.sparkContext.broadcast(
        find_hot_keys(texts_df, iter_anchor_keys, tuning)[0]
    )
    n_segments = (
        (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
        * 2
        / (sorter.reach + 1)
    )
    anchor_exchange = Exchange.sized(
        spark, sorter.dtype, sorter.keys, n_segments / n_waves, tuning
    )
    doc_exchange = Exchange.sized(
        spark, SPAN_DTYPE, lambda spans: spans["doc_id"], n_segments, tuning
    )

    def emit_segments(
        batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[np.ndarray]:
        return _combine_hot_segments(
            _iter_segments(batches, sorter, wave, n_waves),
            sorter,
            hot_anchors.value,
            tuning.bucket_bytes,
        )

    @releasing
    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in buffer_arrays(
            sorter.repeats(anchor_exchange.open(batches)), BLOCK_BYTES
        ):
            yield pa.record_batch({"repeats": [spans.tobytes()]})

    wave_dfs = (
        anchor_exchange.deal(texts_df, partial(emit_segments, wave=wave))
        for wave in range(n_waves)
    )
    duplicates_df = reduce(
        DataFrame.union,
        (
            checkpoint_rows(df.mapInArrow(find_duplicates, "repeats binary"))
            for df in wave_dfs
        ),
    )
    shuffled_df = doc_exchange.deal(
        duplicates_df.coalesce(doc_exchange.n_buckets),
        lambda batches: (unpack(batch["repeats"], SPAN_DTYPE)[0] for batch in batches),
    )
    return checkpoint_rows(
        shuffled_df.mapInArrow(
            lambda batches: _merge_spans(doc_exchange.open(batches)),
            "doc_id long, spans binary",
        )
    )


def apply_span_cuts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `repeated_spans` from each row, returning doc_id, n_bytes, n_removed, n_spans and `kept` (raw bytes).

    Null text is treated as empty.
    """

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(parts) for parts in _kept_parts(texts, packed_spans)], pa.binary()
        )

    joined_df = _with_spans(docs.select("doc_id", "text"), spans)
    text = coalesce("row.text", lit("")).cast("binary")
    n_spans = coalesce(expr("length(spans) DIV 8"), lit(0))
    deduped_df = joined_df.select(
        "doc_id",
        length(text).cast("long").alias("n_bytes"),
        n_spans.alias("n_spans"),
        remove_spans(text, "spans").alias("kept"),
    )
    return deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_bytes - length(kept) AS n_removed", "n_spans", "kept"
    )


def remove_repeats(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove `repeated_spans` from the `text` column of `docs`, dropping rows that lose all their text.

    Partially removed characters are dropped too, so the text stays valid UTF-8. Null and empty texts are unchanged.
    """

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, packed_spans: pa.Array) -> pa.Array:
        decoded = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _kept_parts(texts, packed_spans)
        )
        return pa.array(list(decoded), pa.string())

    has_spans = col("spans").isNotNull()
    # Send only texts with spans to Python. Marking the UDF nondeterministic stops Spark duplicating it in the filter.
    remaining_text = remove_spans.asNondeterministic()(
        when(has_spans, col("row.text").cast("binary")), "spans"
    )
    deduped_df = (
        _with_spans(docs, spans)
        .withColumn("left", remaining_text)
        .filter(~has_spans | (col("left") != ""))
    )
    text = when(has_spans, col("left")).otherwise(col("row.text"))
    return deduped_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], sorter: SuffixSorter, *wave: int
) -> Iterator[np.ndarray]:
    for block in iter_blocks(batches, "text"):
        yield from sorter.segments(
            block["doc_id"].to_numpy(), *unpack(block["text"]), *wave
        )


def _combine_hot_segments(
    stream: Iterator[np.ndarray],
    sorter: SuffixSorter,
    hot_keys: np.ndarray,
    max_bytes: int,
) -> Iterator[np.ndarray]:
    """Combine segments with hot anchors map-side, so a common passage is shuffled once per `max_bytes` buffered."""
    buffer, buffered_bytes = [], 0
    for segments in stream:
        is_hot = find_sorted(hot_keys, sorter.keys(segments)) >= 0
        yield segments.compress(~is_hot)
        buffer.append(segments.compress(is_hot))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= max_bytes:
            yield from sorter.split_hot(concatenate(buffer, sorter.dtype))
            buffer, buffered_bytes = [], 0
    yield from sorter.split_hot(concatenate(buffer, sorter.dtype))


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    return docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(spans), "doc_id", "left"
    )


def _merge_spans(spans: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping spans within each document."""
    if not len(spans):
        return
    doc_ids, doc_indices = np.unique(spans["doc_id"], return_inverse=True)
    # With the document index in the high bits, starts and stops sort independently and no span crosses documents.
    starts = doc_indices << 33 | spans["start"]
    starts, stops = np.sort(starts), np.sort(starts + spans["length"])
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    offsets = np.append(np.flatnonzero(run_starts(starts >> 33)), len(starts))
    bounds = np.column_stack([starts, stops]).astype("<u4").ravel()
    yield pa.record_batch({"doc_id": doc_ids, "spans": pack(bounds, 2 * offsets)})


def _kept_parts(texts: pa.Array, packed_spans: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.fill_null(b""), packed_spans.to_pylist()):
        data = text.as_py()
        bounds = [0, *np.frombuffer(spans or b"", "<u4").tolist(), len(data)]
        yield [data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
