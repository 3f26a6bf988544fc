import random
import zlib

import numpy as np
import pytest

from gradeloom.llm import jobs
from gradeloom.llm.byte_cnn import FILTER_MASK, ByteNetwork
from gradeloom.llm.language_id import LanguageIdentifier
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support import read_rows, collect_tuples

RNG = random.Random(0)
LABELLED_ROWS = [
    (0, generate_text(RNG, 60, lang), lang) for lang in SYLLABLES for _ in range(30)
]
INVALID_ROWS = [(1, None, "xx"), (2, "12345", "xx"), (3, "no label", None)]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return LanguageIdentifier.fit(
        documents(spark, LABELLED_ROWS + INVALID_ROWS), steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            param.astype(np.float64)
            for param in ByteNetwork.untrained(3, rng).parameters()
        )
    )
    windows = rng.integers(257, size=(5, 12))
    labels = rng.integers(3, size=5)

    def loss(param_index: int, delta: np.ndarray) -> float:
        perturbed = ByteNetwork(
            *(
                param + delta if i == param_index else param
                for i, param in enumerate(network.parameters())
            )
        )
        return -np.log(perturbed.probabilities(windows)[np.arange(5), labels]).mean()

    for param_index, gradient in enumerate(network.gradients(windows, labels)):
        delta = rng.normal(0, 1e-7, gradient.shape) * (
            FILTER_MASK if gradient.shape == FILTER_MASK.shape else 1
        )
        assert (
            loss(param_index, delta) - loss(param_index, -delta)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_held_out_accuracy_on_sample(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    predictions = collect_tuples(jobs.document_languages(spark, sample))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert sorted(row[:2] for row in predictions) == expected_split
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )


def test_predicts_from_full_text_and_returns_undetermined_without_letters(
    spark, identifier
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3_000, "de") + generate_text(rng, 9_000, "fr"),
        generate_text(rng, 4, "de"),
    ]
    docs_df = documents(spark, [(None, text, "en") for text in texts * 2])
    predictions = collect_tuples(
        identifier.label(docs_df).select("text", "lang_pred", "score")
    )
    assert len(predictions) == 2 * len(texts)
    for text, lang, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 1 / 3 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert {(texts[-2], "fr"), (texts[-1], "de")} < {row[:2] for row in predictions}

    accepted_df = identifier.accept(docs_df)
    assert accepted_df.columns == docs_df.columns
    expected = [(text, "extra") for text, _, score in predictions if score >= 0.5]
    assert sorted(collect_tuples(accepted_df.select("text", "score"))) == sorted(
        expected
    )


def test_fit_is_independent_of_ids_source_and_partitioning(spark, identifier):
    renumbered_rows = [
        (doc_id + 5, text, lang, "elsewhere")
        for doc_id, text, lang in LABELLED_ROWS + INVALID_ROWS
    ]
    refitted = LanguageIdentifier.fit(
        documents(spark, renumbered_rows, n_partitions=7), steps=150
    )
    assert refitted.languages == identifier.languages == ("de", "en", "fr")
    np.testing.assert_array_equal(refitted.network.filters, identifier.network.filters)


def test_predicts_undetermined_without_training_data(spark):
    untrained = LanguageIdentifier.fit(documents(spark, []))
    assert collect_tuples(
        untrained.label(documents(spark, [(1, "text")])).select("lang_pred", "score")
    ) == [("und", 0.0)]
    assert untrained.label(documents(spark, [])).isEmpty()
