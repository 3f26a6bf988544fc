"""Tests that query plans and task sizes scale to large and skewed data."""

import hashlib
import re
import weakref
from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from gradeloom.operators import partials, splits
from gradeloom.operators.distribution import (
    BROADCAST_LIMIT,
    fits_broadcast,
    once_per_table,
    create_local_dataframe,
    ensure_parallelism,
)
from gradeloom.operators.ordering import number_rows
from gradeloom.operators.scores import score_table, standardize
from gradeloom.operators.spelling import unknown_words
from gradeloom.operators.tokens import with_lemmas
from gradeloom.plans import embeddings, intake, labels, language, ridge_graders, wording
from gradeloom.session import temporary_settings
from gradeloom.sources.tables import SCHEMAS
from tests.support import collect_tuples


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_tied_grades_is_distributed_across_partitions(spark, as_if_huge):
    essays = spark.range(8_000).selectExpr(
        "id * id AS essay_id", "1 AS essay_set", "5 AS grade"
    )
    ranked = number_rows(essays, ["essay_set"], ["grade", "essay_id"], "position")
    assert ranked.filter("essay_id <> (position - 1) * (position - 1)").isEmpty()
    assert (
        max(
            n
            for _, n in collect_tuples(
                ranked.groupBy(spark_partition_id()).agg(count("position"))
            )
        )
        < 4_000
    )


def test_hot_key_is_salted_when_lookup_table_is_too_large_to_broadcast(
    spark, as_if_huge
):
    essays = spark.range(30_000).selectExpr(
        "id AS essay_id",
        "int(if(id % 2 = 0, 0, id)) AS essay_set",
        "int(id % 7) AS domain1_score",
        "translate(string(essay_set), '0123456789', 'abcdefghij') AS essay",
    )
    lemmas = create_local_dataframe(spark, [("a", "b")], SCHEMAS["lemmas"])
    lexicon = create_local_dataframe(spark, [("b",)], "word string")
    # Disable adaptive query execution, as in a stateful streaming query.
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for joined_df in (
            standardize(essays),
            unknown_words(essays, lexicon, ["essay_id"]),
        ):
            partition_sizes = Counter(
                collect_tuples(joined_df.select(spark_partition_id()))
            )
            assert max(partition_sizes.values()) < 0.4 * partition_sizes.total()
        assert re.search(
            r"hashpartitioning\(token#\d+, _salt",
            get_executed_plan(with_lemmas(essays, lemmas)),
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_merge_partials_respects_fan_in_limit(spark, monkeypatch, keys):
    monkeypatch.setattr(partials, "FAN_IN", 3)

    def merge_and_track_max_fan_in(partial_aggregates):
        counts, states = zip(*partial_aggregates)
        return sum(counts), max(*states, bytes([len(counts)]))

    columns = [*(f"7 AS {key}" for key in keys), "1L AS n", "X'00' AS state"]
    partials_df = spark.range(20, numPartitions=20).selectExpr(*columns)
    ((*_, n, max_fan_in),) = collect_tuples(
        partials.merge_partials(partials_df, merge_and_track_max_fan_in)
    )
    assert (n, max_fan_in) == (20, bytes([3]))


def test_once_per_table_caches_result_until_dataframe_is_released(spark):
    prepare = once_per_table(lambda df: set())
    df = spark.range(1)
    cached_ref = weakref.ref(prepare(df))
    assert prepare(df) is cached_ref() is not prepare(spark.range(1))
    del df
    assert cached_ref() is None


@pytest.mark.parametrize(("n", "groups"), [(1, "4"), (4, "1234"), (7, "0122344")])
def test_quintile_bins_are_right_closed(spark, n, groups):
    essays = spark.range(n).selectExpr(
        "id AS essay_id", "1 AS essay_set", "2 AS domain1_score"
    )
    actual = sorted(
        collect_tuples(
            score_table(essays).select("essay_id", "score", "pct_rank", "rank_group")
        )
    )
    assert actual == [(i, 0.0, (i + 1) / n, group) for i, group in enumerate(groups)]


@pytest.mark.parametrize(
    ("n", "n_train"), [(1, 1), (5, 4), (15, 10), (45, 32), (60_000, 42_000)]
)
def test_exact_split_finds_cutoff_without_full_sort(spark, monkeypatch, n, n_train):
    monkeypatch.setattr(splits, "MAX_SORTED_KEYS", 1)
    essays = spark.range(n).toDF("essay_id")
    train = collect_tuples(essays.filter(splits.exact_split(essays) == "train"))
    hash_ordered_ids = sorted(
        range(n),
        key=lambda essay_id: hashlib.md5(f"42:{essay_id}".encode()).hexdigest(),
    )
    assert {essay_id for (essay_id,) in train} == set(hash_ordered_ids[:n_train])


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    with temporary_settings(spark, {BROADCAST_LIMIT: "10000"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            create_local_dataframe(spark, [("x" * 10_000,)], "word string")
        )
        assert not fits_broadcast(
            create_local_dataframe(spark, [([0.0] * 2_000,)], "vector array<double>")
        )


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism + 1)
    assert ensure_parallelism(df, "id") is df


@pytest.mark.parametrize(
    "job",
    [
        labels.train_test_split,
        labels.standardize_on_train,
        language.surface_features,
        wording.content_tokens,
        embeddings.mean_pool_essays,
        ridge_graders.ridge_predictions,
    ],
    ids=lambda job: job.__name__,
)
def test_row_wise_jobs_shuffle_only_to_repartition_small_inputs(spark, sample, job):
    plan = get_executed_plan(job(spark, sample))
    assert not re.search(
        "ENSURE_REQUIREMENTS|BatchEvalPython|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize(
    "job",
    [
        wording.approx_vocabulary_size,
        embeddings.mean_pool_essays,
        intake.delivery_audit,
    ],
    ids=lambda job: job.__name__,
)
def test_texts_are_tokenized_once(spark, sample, job):
    assert get_executed_plan(job(spark, sample)).count("regexp_extract_all") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(ridge_graders.essays_for_review(spark, sample)),
    )
