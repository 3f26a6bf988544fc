import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from gradeloom.llm import jobs
from gradeloom.llm.arrays import unpack
from gradeloom.llm.exchange import ShuffleConfig, concatenate
from gradeloom.llm.substring_dedup import (
    apply_span_cuts,
    remove_repeats,
    repeated_spans,
)
from gradeloom.llm.suffix_sort import SPAN_DTYPE, SuffixSorter
from tests.llm import brute_force as plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, collect_tuples


def generate_repetitive_texts(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    long_text = generate_text(rng, 14_000, "fr")
    passage = generate_text(rng, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text[60_000:75_000], 60),
    ]
    texts += [
        generate_text(rng, 5) + passage + generate_text(rng, 5) for _ in range(30)
    ]
    texts += [
        passage[start : start + length]
        for start in (0, 7)
        for length in (48, 49, 50, 51)
    ]
    texts += ["".join(rng.choices("ab\0", [30, 1, 1], k=400)) for _ in range(20)]
    return dict(zip(rng.sample(range(-50, 1_000), len(texts)), texts))


@pytest.mark.parametrize("all_hot", [False, True])
@pytest.mark.parametrize("window", [8, 13, 50, 131])
def test_radix_sort_finds_same_repeats_as_brute_force(window, all_hot):
    texts = generate_repetitive_texts(window)
    sorter = SuffixSorter(window)
    text_buffers = unpack(pa.array(texts.values(), pa.string()))
    segments = concatenate(
        list(sorter.segments(np.array(list(texts)), *text_buffers)), sorter.dtype
    )
    if all_hot:
        halves = np.array_split(segments, 2)
        segments = concatenate(
            [part for half in halves for part in sorter.split_hot(half)], sorter.dtype
        )
    bytes_by_doc = {
        doc_id: list((text or "").encode()) for doc_id, text in texts.items()
    }
    for doc_id, start, length in concatenate(
        list(sorter.repeats(segments)), SPAN_DTYPE
    ).tolist():
        bytes_by_doc[doc_id][start : start + length] = [None] * length
    for doc_id, (_, expected) in plain.remove_repeated_substrings(
        texts, window
    ).items():
        assert (
            bytes(byte for byte in bytes_by_doc[doc_id] if byte is not None) == expected
        )


def test_repeated_passages_match_brute_force_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining),
            n_spans,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (n_spans, remaining) in plain.remove_repeated_substrings(
            texts, 50
        ).items()
    ]
    assert_same_rows(collect_tuples(jobs.repeated_passages(spark, data_dir)), expected)


def test_deduplicates_skewed_passages_across_buckets_without_broadcast(
    spark, as_if_huge
):
    texts = generate_repetitive_texts(0)
    docs_df = documents(spark, texts.items())
    spans_df = repeated_spans(
        docs_df,
        tuning=ShuffleConfig(
            bucket_bytes=50_000, fan_out=4, sample_one_in=1, hot_documents=3
        ),
    )
    actual = {
        doc_id: (n_spans, remaining)
        for doc_id, _, _, n_spans, remaining in collect_tuples(
            apply_span_cuts(docs_df, spans_df)
        )
    }
    assert actual == plain.remove_repeated_substrings(texts, 50)


def test_remove_repeats_keeps_valid_utf8_and_preserves_rows_without_lower_id_match(
    spark,
):
    passage = generate_text(random.Random(0), 20)
    unchanged_rows = [
        (1, f"{passage}é"),
        (1, f"{passage}é"),
        (None, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, [*unchanged_rows, (2, f"<{passage}è>"), (3, passage)])
    deduplicated_df = remove_repeats(docs_df, repeated_spans(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text")),
        [*unchanged_rows, (2, "<>")],
    )


def test_empty_input_returns_empty_result(spark):
    docs_df = documents(spark, [])
    assert apply_span_cuts(docs_df, repeated_spans(docs_df)).isEmpty()
