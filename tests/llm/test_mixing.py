import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, explode, lit, rand, row_number

from gradeloom.llm import jobs, mixing
from gradeloom.operators.distribution import create_local_dataframe
from tests.llm import brute_force as plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, read_rows, collect_tuples


def compute_target_sizes(sizes: Counter) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}, {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source: 3 * size
            for source, size in sizes.items()
            if scale * weights[source] > 3 * size
        }
        if over_cap == capped:
            return {
                source: float(capped.get(source, scale * weights[source]))
                for source in sizes
            }
        capped = over_cap


def assert_meets_targets(plan: list[dict], rows: list[tuple]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.split_words(text))
    targets = compute_target_sizes(sizes)
    expected = [
        (doc_id, len(plain.split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        [
            (row["doc_id"], row["size"], row["source_size"], row["target"])
            for row in plan
        ],
        expected,
    )
    for row in plan:
        rate = row["target"] / max(row["source_size"], 1)
        assert (
            np.floor(rate) <= row["copies"] <= np.ceil(rate) <= 3
            and row["taken"] == row["copies"] * row["size"]
        )
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=0.02, abs=10)


def test_source_mix_meets_targets_on_sample(spark, sample):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample, "documents")
    ]
    assert_meets_targets(jobs.source_mix(spark, sample).toArrow().to_pylist(), rows)


def test_mix_handles_skewed_sources_and_edge_cases_regardless_of_partitioning(
    spark, request
):
    rng = random.Random(0)
    counts = {"hot": 900, "Z": 3, "é": 40, "ｚ": 150, "𝒜": 90, "": 20, None: 60}
    rows = [
        ("w " * rng.randint(1, 99), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    rows += [*((text, "hot") for text in EDGE_CASE_TEXTS), (None, "wordless")]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)] + [
        (None, "a b", None),
        *[(-1, "a b c", "hot")] * 9,
    ]
    docs_df = documents(
        spark, [(doc_id, text, "en", source) for doc_id, text, source in rows]
    )
    baseline_plan = (
        mixing.plan_mix(docs_df, mixing.cycling_weights(docs_df)).toArrow().to_pylist()
    )
    assert_meets_targets(baseline_plan, rows)

    request.getfixturevalue("as_if_huge")
    plan_df = mixing.plan_mix(docs_df.repartition(7), mixing.cycling_weights(docs_df))
    assert_same_rows(
        collect_tuples(plan_df),
        [tuple(row.values()) for row in baseline_plan],
        tolerance=0,
    )
    mixed_df = mixing.apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        (row["doc_id"],) for row in baseline_plan for _ in range(row["copies"])
    )
    assert Counter(collect_tuples(mixed_df.select("doc_id"))) == expected_counts


def test_unlisted_source_gets_zero_copies_and_empty_input_gives_empty_plan(spark):
    weights_df = create_local_dataframe(
        spark, [("listed", 1.0)], "source string, weight double"
    )
    docs_df = documents(
        spark, [(1, "a", "en", "listed"), (2, "a b c d", "en", "other")]
    )
    assert dict(
        collect_tuples(mixing.plan_mix(docs_df, weights_df).select("doc_id", "copies"))
    ) == {1: 3, 2: 0}
    assert mixing.plan_mix(documents(spark, []), weights_df).isEmpty()


def test_pareto_sampling_matches_inclusion_probabilities(spark):
    probabilities = [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 0.9, 1.0]
    units_df = spark.range(4_000).select(
        "id", explode(lit(probabilities)).alias("inclusion")
    )
    key = mixing.pareto_key(col("uniform"), col("inclusion"))
    keyed_df = units_df.withColumn("uniform", rand(1)).withColumn("key", key)
    rank = row_number().over(Window.partitionBy("id").orderBy("key"))
    draws_df = keyed_df.withColumn("drawn", rank <= round(sum(probabilities)))
    observed_rates = dict(
        collect_tuples(draws_df.groupBy("inclusion").agg(avg(col("drawn").cast("int"))))
    )
    assert [observed_rates[inclusion] for inclusion in probabilities] == pytest.approx(
        probabilities, abs=0.03
    )
