"""Weighted source mixing using Pareto order sampling (Rosén 1997).

A source with a target of 2.3 times its word count contributes two guaranteed copies of every document, plus a sample
for the remaining 0.3. The sample is stratified by length, so a fixed sample size also fixes the word count and the
source's length distribution is preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gradeloom.llm.arrays import WORD
from gradeloom.llm.staging import checkpoint_rows
from gradeloom.operators.distribution import join_lookup
from gradeloom.operators.ordering import number_rows

STRATA_PER_OCTAVE = 4


def cycling_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Return (source, weight) rows, assigning `cycle` round-robin to sources in code point order, nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute the number of copies of each document for a mix of `scale` times the corpus word count.

    `weights` has source and weight columns. Null is a valid source, and unlisted sources get weight 0. Each source's
    target is capped at `max_copies` times its word count, with the excess redistributed to the others by weight.

    Returns one row per input row, including duplicates: doc_id, source, size (word count; 0 for null text),
    source_size, target (per source), copies and taken (copies times size). The plan is deterministic for a given
    seed, regardless of partitioning.
    """
    size = col("size")
    stratum = floor(log2(size + 0.5) * STRATA_PER_OCTAVE).alias("stratum")
    doc_sizes = checkpoint_rows(_with_size(docs).select("*", _source_key(), stratum))
    sources = _summarise_sources(doc_sizes, weights)
    target = least(
        col("weight") * _solve_words_per_weight(sources, scale, max_copies),
        col("source_size") * max_copies,
    )
    strata = checkpoint_rows(_allocate_strata(sources.withColumn("target", target)))

    candidates = join_lookup(doc_sizes, strata, ["key", "stratum"], ["doc_id"])
    inclusion_prob = col("draws") * size / greatest("words", lit(1))
    candidates = candidates.withColumn(
        "rank_key", pareto_key(_uniform(seed), inclusion_prob)
    )
    ranked = number_rows(
        candidates, ["key", "stratum"], ["rank_key", "doc_id", "size"], "place"
    )
    copies = col("certain") + (col("place") <= col("draws")).cast("long")
    return ranked.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * size).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its copy count from `plan_mix`."""

    def with_join_keys(df: DataFrame, payload: Column) -> DataFrame:
        # The struct key makes the join null-safe, and the occurrence number distinguishes duplicate rows.
        keyed = df.select(struct("doc_id", "source", "size").alias("identity"), payload)
        return keyed.withColumn(
            "occurrence",
            row_number().over(Window.partitionBy("identity").orderBy("identity")),
        )

    keyed_docs = with_join_keys(_with_size(docs, struct("*").alias("row")), col("row"))
    joined = keyed_docs.join(
        with_join_keys(plan, col("copies")), ["identity", "occurrence"]
    )
    return joined.select(inline(array_repeat("row", col("copies").cast("int"))))


def pareto_key(uniform: Column, inclusion_prob: Column) -> Column:
    """Return the Pareto ranking key: the odds of `uniform` divided by the odds of `inclusion_prob`.

    Selecting the n lowest keys yields a sample with approximately the given inclusion probabilities.
    """
    key = try_divide(
        uniform * (1 - least(inclusion_prob, lit(1.0))), (1 - uniform) * inclusion_prob
    )
    return coalesce(key, lit(float("inf")))


def _with_size(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    size = regexp_count(coalesce("text", lit("")), lit(WORD)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), *extra_columns)


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("key")


def _uniform(seed: int) -> Column:
    return (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52


def _summarise_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's weight, word count and strata, ordered longest documents first.

    The range of possible document lengths limits each source to 128 strata.
    """
    strata = doc_sizes.groupBy("key", "stratum").agg(
        count("*").alias("n"),
        F.sum("size").alias("words"),
        expr("greatest(try_divide(sum(pow(size, 2)), sum(size)), 1)").alias(
            "words_per_draw"
        ),
    )
    sorted_strata = sort_array(
        collect_list(struct("stratum", "n", "words", "words_per_draw")), asc=False
    )
    sources = strata.groupBy("key").agg(
        F.sum("words").alias("source_size"), sorted_strata.alias("strata")
    )
    key_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    return checkpoint_rows(
        sources.join(key_weights, "key", "left").fillna({"weight": 0.0})
    )


def _solve_words_per_weight(sources: DataFrame, scale: float, max_copies: int) -> float:
    """Use water-filling to find the words per unit of weight that meet the total target under per-source caps."""
    words_per_weight = 0.0
    capacity = col("source_size") * max_copies
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * scale - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _allocate_strata(sources: DataFrame) -> DataFrame:
    """Compute each stratum's guaranteed copies and sample size, carrying rounding error over to shorter documents."""
    rate = col("target") / greatest("source_size", lit(1))

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        word_budget = acc["owed"] + (rate - floor(rate)) * stratum["words"]
        draws = least(
            greatest(
                F.round(word_budget / stratum["words_per_draw"]).cast("long"), lit(0)
            ),
            stratum["n"],
        )
        word_budget -= least(draws * stratum["words_per_draw"], stratum["words"])
        return struct(
            word_budget.alias("owed"), concat(acc["draws"], array(draws)).alias("draws")
        )

    initial_acc = struct(
        lit(0.0).alias("owed"), array().cast("array<long>").alias("draws")
    )
    allocated = sources.withColumn(
        "draws", aggregate("strata", initial_acc, allocate_stratum)["draws"]
    )
    exploded = allocated.select(
        "key", "source_size", "target", inline(arrays_zip("strata", "draws"))
    )
    return exploded.select(
        "key",
        "source_size",
        "target",
        floor(rate).alias("certain"),
        "strata.stratum",
        "strata.words",
        "draws",
    )
