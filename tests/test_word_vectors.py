from collections import Counter, defaultdict

import numpy as np
import pytest

from gradeloom.operators import neighbours
from gradeloom.operators.distribution import BROADCAST_LIMIT, create_local_dataframe
from gradeloom.operators.pooling import pool_vectors
from gradeloom.plans import embeddings, embeddings_sql, wording_sql
from gradeloom.session import temporary_settings
from gradeloom.sources.workspace import Workspace
from tests import brute_force as plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fail,
    read_rows,
    run_sql,
    collect_tuples,
)

TOKENIZED_SCHEMA = "essay_id long, tokens array<string>"
VECTOR_SCHEMA = "word string, vector array<float>"


def query_content_words(
    data_dir: str, tokens_sql: str = wording_sql.WITH_RAW_TOKENS
) -> list[tuple]:
    """Return (essay_id, essay_set, words) with stop words removed, omitting essays with no remaining words."""
    query = "SELECT essay_id, essay_set, list(word ORDER BY place) FROM token_rows WHERE NOT is_stop_word GROUP BY ALL"
    return run_sql(f"{tokens_sql} {query}", data_dir)[1]


@pytest.mark.parametrize(("size", "lift"), [("sample", 1.25), ("large", 2)])
def test_word_vectors_cluster_by_topic(spark, request, size, lift):
    data_dir = request.getfixturevalue(size)
    topic_counts = defaultdict(Counter)
    for _, topic, words in query_content_words(data_dir):
        for word in words:
            topic_counts[word][topic] += 1
    words, counts, vectors = zip(
        *collect_tuples(embeddings.train_word_vectors(spark, data_dir))
    )
    assert dict(zip(words, counts)) == {
        word: freq.total() for word, freq in topic_counts.items() if freq.total() >= 5
    }
    assert (
        np.isfinite(vectors).all()
        and np.shape(vectors)[1] == 300
        and np.any(vectors, axis=1).all()
    )
    dominant_topics = [
        min(topic_counts[word], key=lambda topic: (-topic_counts[word][topic], topic))
        for word in words
    ]
    assert plain.neighbour_lift(vectors, dominant_topics) >= lift


def test_synonyms_cooccur_with_query_word(spark, large):
    ranks, synonyms, cosines = zip(
        *sorted(collect_tuples(embeddings.trained_synonyms(spark, large)))
    )
    assert ranks == (1, 2, 3, 4, 5) and list(cosines) == sorted(cosines, reverse=True)
    essays = [np.array(words, dtype=object) for *_, words in query_content_words(large)]
    in_window = np.concatenate(
        [np.convolve(words == "bike", np.ones(11))[5:-5] > 0 for words in essays]
    )
    assert (
        in_window[np.isin(np.concatenate(essays), synonyms)].mean()
        >= 2 * in_window.mean()
    )


@pytest.mark.parametrize("n_broadcast", [0, 6])
def test_pooling_is_independent_of_broadcast_threshold(spark, awkward, n_broadcast):
    with temporary_settings(spark, {BROADCAST_LIMIT: str(n_broadcast * 2_500)}):
        assert_matches_sql(
            embeddings.mean_pool_essays(spark, awkward),
            embeddings_sql.MEAN_ESSAY_VECTORS,
            awkward,
        )


def test_trained_essay_vectors_are_means_of_saved_word_vectors(
    spark, data_dir, tmp_path, monkeypatch
):
    actual = collect_tuples(embeddings.embed_essays_trained(spark, data_dir, tmp_path))
    saved_df = (
        Workspace(spark, data_dir, tmp_path).stage("corrected_word_vectors").read()
    )
    vectors = {word: np.array(vector) for word, _, vector in collect_tuples(saved_df)}
    words_by_essay = {
        essay_id: words
        for essay_id, _, words in query_content_words(
            data_dir, wording_sql.WITH_CORRECTED_TOKENS
        )
    }
    counts = Counter(word for words in words_by_essay.values() for word in words)
    assert set(vectors) == {word for word, n in counts.items() if n >= 5}

    expected = []
    for essay in read_rows(data_dir, "essays"):
        if essay["domain1_score"] is not None:
            words = words_by_essay.get(essay["essay_id"], [])
            token_vectors = [vectors[word] for word in words if word in vectors]
            mean = sum(token_vectors, np.zeros(300)) / max(len(words), 1)
            expected.append(
                (
                    essay["essay_id"],
                    essay["essay_set"],
                    len(words),
                    len(token_vectors),
                    list(mean),
                )
            )
    assert_same_rows(actual, expected)
    if len(actual) >= 1_000:
        topics, means = zip(
            *[(topic, mean) for _, topic, _, n_known, mean in actual if n_known]
        )
        assert plain.neighbour_lift(means, topics) >= 2

    monkeypatch.setattr(embeddings, "fit_word_vectors", fail)
    assert_same_rows(
        collect_tuples(embeddings.embed_essays_trained(spark, data_dir, tmp_path)),
        actual,
        tolerance=0,
    )


@pytest.mark.parametrize(
    ("mean", "expected"), [(False, [4.0, 8.0]), (True, [1.0, 2.0])]
)
def test_pooling_treats_oov_tokens_as_zero_vectors(spark, mean, expected):
    essays_df = create_local_dataframe(
        spark, [(1, ["a", "?", "a", "A"]), (2, [])], TOKENIZED_SCHEMA
    )
    pooled_df = pool_vectors(
        essays_df,
        create_local_dataframe(spark, [("a", [2.0, 4.0])], VECTOR_SCHEMA),
        mean,
        size=2,
    )
    assert_same_rows(
        collect_tuples(pooled_df), [(1, 4, 2, expected), (2, 0, 0, [0.0, 0.0])]
    )


def assert_neighbour_recall(actual: list[tuple], vectors: list[tuple]) -> None:
    words, nonzero_vectors = zip(
        *[(word, vector) for word, vector in vectors if any(vector)]
    )
    index = {word: i for i, word in enumerate(words)}
    cosines = plain.pairwise_cosines(nonzero_vectors)
    k = min(5, len(words) - 1)
    assert sorted(row[:2] for row in actual) == [
        (word, rank) for word in sorted(words) for rank in range(1, k + 1)
    ]
    assert len({(word, neighbour) for word, _, neighbour, _ in actual}) == len(actual)
    true_cosines = [
        cosines[index[word], index[neighbour]]
        for word, _, neighbour, _ in sorted(actual)
    ]
    np.testing.assert_allclose(
        [row[3] for row in sorted(actual)], true_cosines, atol=1e-6
    )
    assert (np.diff(np.reshape(true_cosines, (-1, k))) <= 1e-9).all()
    kth_cosines = np.sort(cosines, axis=1)[:, -k]
    assert (
        np.mean(
            [cosine >= kth_cosines[index[word]] - 1e-6 for word, *_, cosine in actual]
        )
        >= 0.9
    )


def test_approx_neighbour_recall(spark, data_dir):
    vectors = [tuple(row.values()) for row in read_rows(data_dir, "word_vectors")]
    assert_neighbour_recall(
        collect_tuples(embeddings.approx_word_neighbours(spark, data_dir)), vectors
    )


@pytest.mark.parametrize(("n_distinct", "n_copies"), [(600, 300), (3, 0), (1, 20)])
def test_approx_neighbour_recall_with_unclustered_and_duplicate_vectors(
    spark, monkeypatch, n_distinct, n_copies
):
    monkeypatch.setattr(neighbours, "BLOCK_WORDS", 8)
    monkeypatch.setattr(neighbours, "SHELF_WORDS", 20)
    distinct_vectors = np.random.default_rng(0).normal(size=(n_distinct, 40)).tolist()
    vectors = [
        (f"w{i}", vector)
        for i, vector in enumerate(distinct_vectors + distinct_vectors[:1] * n_copies)
    ]
    assert_neighbour_recall(
        collect_tuples(
            neighbours.all_neighbours(
                create_local_dataframe(spark, vectors, VECTOR_SCHEMA)
            )
        ),
        vectors,
    )


def test_approx_neighbour_recall_with_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHELF_WORDS", 8_192)
    rng, n_words = np.random.default_rng(0), 50_000
    vectors = rng.normal(size=(500, 32))[rng.integers(500, size=n_words)] + rng.normal(
        0, 0.5, (n_words, 32)
    )
    vectors_df = create_local_dataframe(
        spark,
        [(str(word), vector) for word, vector in enumerate(vectors.astype("f4"))],
        VECTOR_SCHEMA,
    )
    actual = collect_tuples(
        neighbours.all_neighbours(vectors_df).filter("int(word) < 300")
    )
    kth_cosines = np.sort(
        plain.normalize_rows(vectors[:300]) @ plain.normalize_rows(vectors).T
    )[:, -6]
    assert len(actual) == 5 * 300
    assert (
        np.mean(
            [cosine >= kth_cosines[int(word)] - 1e-6 for word, *_, cosine in actual]
        )
        >= 0.9
    )


@pytest.mark.parametrize("word", ["absent", "water"])
def test_word_with_missing_or_zero_vector_has_no_neighbours(spark, awkward, word):
    assert embeddings.nearest_words(spark, awkward, word).isEmpty()
