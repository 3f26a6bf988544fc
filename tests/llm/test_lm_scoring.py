import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gradeloom.llm import jobs, word_counts
from gradeloom.llm.arrays import lengths_to_offsets
from gradeloom.llm.attention import STRIDE, AttentionModel
from gradeloom.llm.lm_scoring import score_documents
from tests.llm import brute_force as plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, read_rows, collect_tuples

N_SYMBOLS = 40
MODEL = AttentionModel(1_000 / np.arange(1, N_SYMBOLS + 1))
WEIGHTS = MODEL.initial(0) + np.random.default_rng(0).normal(
    0, 0.3, len(MODEL.initial(0))
)


def compute_log2_probabilities(
    texts: list, weights: np.ndarray = WEIGHTS
) -> np.ndarray:
    return MODEL.log2_probabilities(
        weights,
        np.concatenate(texts).astype(int),
        lengths_to_offsets(list(map(len, texts))),
    )


def expected_baseline_rows(
    rows: list[tuple[int | None, str | None, bool]],
) -> list[tuple]:
    tokenized_docs = [[*plain.split_lowercase_words(text), b""] for _, text, _ in rows]
    counts = Counter(
        token
        for tokens, (*_, held_out) in zip(tokenized_docs, rows)
        if not held_out
        for token in tokens
    )
    n_train_tokens = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_doc = [
        np.array([counts[token] for token in tokens]) for tokens in tokenized_docs
    ]
    return [
        (
            doc_id,
            held_out,
            len(freqs),
            int((freqs > 0).sum()),
            n_train_tokens,
            np.log10((freqs + 0.5) / smoothed_total).sum(),
        )
        for freqs, (doc_id, _, held_out) in zip(counts_per_doc, rows)
    ]


@pytest.mark.parametrize(
    "length", [0, 1, STRIDE - 1, STRIDE, STRIDE + 1, 3 * STRIDE + 5]
)
def test_continuation_probabilities_sum_to_prefix_probability(length):
    """This holds only if each symbol is scored exactly once, from a normalized distribution, with no lookahead."""
    prefix = np.random.default_rng(length).integers(N_SYMBOLS, size=length).tolist()
    prefix_score, *continuation_scores = compute_log2_probabilities(
        [prefix, *([*prefix, symbol] for symbol in range(N_SYMBOLS))]
    )
    assert np.exp2(continuation_scores - prefix_score).sum() == pytest.approx(1)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = [rng.integers(N_SYMBOLS, size=length) for length in (3, 60)]
    gradient = MODEL.gradient(
        WEIGHTS, MODEL.windows(np.concatenate(texts), np.array([0, 3, 63]))[0]
    )
    for param_index in range(len(MODEL.weights(WEIGHTS))):
        delta = np.zeros_like(WEIGHTS)
        param_delta = MODEL.weights(delta)[param_index]
        param_delta += rng.normal(0, 1e-6, param_delta.shape)
        loss_delta = (
            compute_log2_probabilities(texts, WEIGHTS - delta)
            - compute_log2_probabilities(texts, WEIGHTS + delta)
        ).sum() / 2
        assert loss_delta == pytest.approx(gradient @ delta, rel=1e-4)


def test_batched_scores_and_gradients_match_unbatched():
    rng = np.random.default_rng(3)
    texts = [
        rng.integers(N_SYMBOLS, size=length) for length in rng.integers(1, 900, 100)
    ]
    assert compute_log2_probabilities(texts) == pytest.approx(
        [compute_log2_probabilities([text])[0] for text in texts]
    )
    windows = [MODEL.windows(text, np.array([0, len(text)]))[0] for text in texts]
    expected_gradient = sum(
        MODEL.gradient(WEIGHTS, text_windows) for text_windows in windows
    )
    assert MODEL.gradient(WEIGHTS, np.concatenate(windows)) == pytest.approx(
        expected_gradient, abs=1e-6
    )


def test_attention_learns_context_beyond_previous_symbol():
    texts = [
        np.tile(trigram, 16)
        for trigram in np.random.default_rng(2).integers(8, size=(12_000, 3))
    ]
    windows, _ = MODEL.windows(
        np.concatenate(texts[100:]), lengths_to_offsets([48] * len(texts[100:]))
    )
    assert (
        compute_log2_probabilities(
            texts[:100], MODEL.train(MODEL.initial(0), windows, (0.1, 0.0), seed=0)
        ).mean()
        / 48
        > -1
    )


def test_model_outperforms_subword_unigram_baseline_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    rows = [
        (doc_id, text, zlib.crc32(str(doc_id).encode()) % 5 == 1)
        for doc_id, text in rows
    ]
    scored = collect_tuples(jobs.language_model_scores(spark, sample))
    assert_same_rows([row[:6] for row in scored], expected_baseline_rows(rows))

    ids_by_doc = {
        doc_id: plain.token_ids(text, -1) for doc_id, text, held_out in rows if held_out
    }
    counts = np.array(
        list(Counter(token for ids in ids_by_doc.values() for token in ids).values())
    )
    assert {row[0]: row[7] for row in scored if row[1]} == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert sum(row[6] for row in scored if row[1]) > 0.85 * counts @ np.log10(
        counts / counts.sum()
    )


def test_edge_case_scores_are_independent_of_partitioning_and_held_out_rows(
    spark, request, monkeypatch
):
    rng = random.Random(0)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 150) for _ in range(40))]),
        (None, "no id"),
        (3, "one"),
    ]
    held_out = col("doc_id") % 4 == 1
    scored = collect_tuples(
        score_documents(documents(spark, rows), held_out, shard_tokens=1_500)
    )
    assert_same_rows(
        [row[:6] for row in scored],
        expected_baseline_rows(
            [(doc_id, text, (doc_id or 0) % 4 == 1) for doc_id, text in rows]
        ),
    )
    assert all(-math.inf < score < 0 for *_, score, _ in scored)

    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(word_counts, "MOST_BROADCAST", 20)
    extended_df = documents(
        spark, [*rows, (101, generate_text(rng, 9_000, "fr"))], n_partitions=5
    )
    rescored = collect_tuples(
        score_documents(extended_df, held_out, shard_tokens=1_500)
    )
    assert_same_rows([row for row in rescored if row[0] != 101], scored, tolerance=1e-4)


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_subword_distribution_is_uniform_without_training_data(spark, rows):
    expected = [(1, True, 2, 0, 0, 0.0, -2 * math.log10(49_409), 2)][: len(rows)]
    assert_same_rows(
        collect_tuples(score_documents(documents(spark, rows), lit(True))),
        expected,
        tolerance=1e-6,
    )
