"""Tests that approximate jobs stay within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from gradeloom.plans import labels, wording
from gradeloom.plans.wording_sql import WITH_RAW_TOKENS
from tests.support import read_rows, run_sql, collect_tuples, write_tables


@pytest.fixture(params=["large", "awkward"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


def term_counts(data_dir: str, condition: str) -> dict[int, Counter]:
    query = f"{WITH_RAW_TOKENS} SELECT essay_set, token, count(*) FROM token_rows WHERE {condition} GROUP BY ALL"
    counts = defaultdict(Counter)
    for topic, term, n in run_sql(query, data_dir)[1]:
        counts[topic][term] = n
    return counts


def assert_frequent_term_estimates(
    estimates: list[tuple], counts: dict[int, Counter]
) -> None:
    reported_terms = {(topic, term) for topic, term, *_ in estimates}
    assert len(reported_terms) == len(estimates)
    for topic, terms in counts.items():
        total = terms.total()
        assert {
            (topic, term) for term, n in terms.items() if n >= 0.005 * total
        } <= reported_terms
    for topic, term, estimate, total in estimates:
        assert total == counts[topic].total()
        assert counts[topic][term] >= 0.004 * total
        assert abs(estimate - counts[topic][term]) <= 0.001 * total


def test_frequent_terms_within_error_bounds(spark, corpus_dir):
    estimates = collect_tuples(wording.approx_frequent_terms(spark, corpus_dir))
    assert_frequent_term_estimates(estimates, term_counts(corpus_dir, "NOT is_ignored"))


def test_vocabulary_size_within_error_bounds(spark, corpus_dir):
    counts = {
        str(topic): terms for topic, terms in term_counts(corpus_dir, "true").items()
    }
    counts["All"] = sum(counts.values(), Counter())
    estimates = collect_tuples(wording.approx_vocabulary_size(spark, corpus_dir))
    assert sorted(topic for topic, *_ in estimates) == sorted(counts)
    for topic, n_tokens, n_distinct in estimates:
        assert n_tokens == counts[topic].total()
        assert abs(n_distinct - len(counts[topic])) <= max(2, 0.05 * len(counts[topic]))


def test_split_ratio_holds_across_topics_and_id_ranges(spark, corpus_dir):
    split = (
        labels.approx_train_test_split(spark, corpus_dir)
        .toPandas()
        .sort_values("essay_id")
    )
    in_train = (split.split == "train").to_numpy()
    topic_masks = [in_train[split.essay_set == topic] for topic in set(split.essay_set)]
    for train_mask in [in_train, *topic_masks, *np.array_split(in_train, 10)]:
        assert abs(train_mask.sum() - 0.7 * len(train_mask)) <= 2.5 * math.sqrt(
            len(train_mask)
        )


def test_split_assignment_is_stable_when_other_essays_are_removed(
    spark, sample, tmp_path
):
    subset_dir = write_tables(
        tmp_path,
        essays=[tuple(essay.values()) for essay in read_rows(sample, "essays")[::-3]],
    )
    assert set(collect_tuples(labels.approx_train_test_split(spark, subset_dir))) < set(
        collect_tuples(labels.approx_train_test_split(spark, sample))
    )
