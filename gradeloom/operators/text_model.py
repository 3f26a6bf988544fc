"""N-gram language modeling of essays, and text generation by sampling from the model.

The empty string serves as both the start padding and the end-of-text token.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    concat,
    expr,
    inline,
    lit,
)

from gradeloom.functions.text import ngrams, raw_tokens
from gradeloom.operators.distribution import join_lookup, create_local_dataframe
from gradeloom.operators.ordering import running_total
from gradeloom.sources.storage import cut_lineage

BOUNDARY = ""
# Sentinel context for finished passages. It is never a real token and only transitions to BOUNDARY.
END_MARKER = " "
STEPS_PER_CHECKPOINT = 5
# In-progress passages are broadcast for the join with the model, so their size must be bounded.
MAX_DRAWN_TOKENS = 5_000_000


def fit_ngrams(essays: DataFrame, order: int = 3) -> DataFrame:
    """Return (context_1, ..., next_token, n, probability) for each distinct n-gram of length `order`.

    Partitions are sorted by context, so lookups in the saved model can skip most of each file.
    """
    context_cols = [f"context_{i}" for i in range(1, order)]
    padded = concat(
        array_repeat(lit(BOUNDARY), order - 1), raw_tokens("essay"), lit([BOUNDARY])
    )
    counts = cut_lineage(
        essays.select(padded.alias("padded"))
        .select(inline(ngrams("padded", [*context_cols, "next_token"])))
        .filter(concat(*context_cols, "next_token") != BOUNDARY)
        .groupBy(*context_cols, "next_token")
        .agg(F.count("*").alias("n"))
    )
    totals = cut_lineage(counts.groupBy(context_cols).agg(F.sum("n").alias("total")))
    model = join_lookup(counts, totals, context_cols, ["next_token"])
    return model.selectExpr(
        *counts.columns, "n / total AS probability"
    ).sortWithinPartitions(*context_cols)


def draw_passages(
    model: DataFrame,
    count: int = 10,
    temperature: float = 0.5,
    max_tokens: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Sample `count` independent passages as (passage_no, passage, n_tokens), or none if the model is empty.

    The next token is sampled with probability proportional to n ** (1 / temperature). Random values are hashes
    of the seed, passage number and step, so results don't depend on partitioning. All passages are generated
    together, with one join against the materialized model per step.
    """
    if count * max_tokens > MAX_DRAWN_TOKENS:
        raise ValueError(
            f"Draw at most {MAX_DRAWN_TOKENS} tokens at a time, and use further seeds for more."
        )
    spark = model.sparkSession
    context_cols = [name for name in model.columns if name.startswith("context_")]
    transitions = _build_transition_ranges(model, context_cols, temperature)
    passages = spark.range(1, count + 1, numPartitions=1).selectExpr(
        "int(id) AS passage_no",
        "'' AS passage",
        "0 AS n_tokens",
        *(f"'{BOUNDARY}' AS {name}" for name in context_cols),
    )
    for steps in batched(range(max_tokens), STEPS_PER_CHECKPOINT):
        for _ in steps:
            passages = _sample_next_token(passages, transitions, context_cols, seed)
        passages = cut_lineage(passages)
        if passages.filter(col(context_cols[0]) != END_MARKER).coalesce(1).isEmpty():
            break
    return passages.selectExpr("passage_no", "trim(passage) AS passage", "n_tokens")


def join_passages(
    passages: DataFrame, essay_id: int = 1, essay_set: int = 1
) -> DataFrame:
    """Concatenate the passages in order into one essay row, or return no rows if there are none."""
    text_expr = "array_join(sort_array(collect_list(struct(passage_no, passage))).passage, ' ') AS essay"
    id_cols = [
        lit(essay_id).cast("bigint").alias("essay_id"),
        lit(essay_set).alias("essay_set"),
    ]
    return passages.agg(expr(text_expr)).filter("essay <> ''").select(*id_cols, "essay")


def _build_transition_ranges(
    model: DataFrame, context_cols: Sequence[str], temperature: float
) -> DataFrame:
    """Assign each context's next tokens cumulative probability intervals [`low`, `high`) that cover [0, 1)."""
    max_counts = cut_lineage(model.groupBy(*context_cols).agg(F.max("n").alias("top")))
    # Integer weights sum exactly, so the intervals have no gaps or overlaps.
    weight = expr(
        f"CAST(pow(n / top, 1 / double({temperature})) * 1e20 AS decimal(25, 0))"
    )
    weighted = join_lookup(model, max_counts, context_cols, ["next_token"]).withColumn(
        "weight", weight
    )
    cumulative = running_total(
        weighted, context_cols, ["next_token"], col("weight"), "so_far"
    )
    totals = cut_lineage(
        weighted.groupBy(*context_cols).agg(expr("double(sum(weight)) AS total"))
    )
    ranges = join_lookup(cumulative, totals, context_cols, ["next_token"]).selectExpr(
        *context_cols,
        "next_token AS token",
        "double(so_far - weight) / total AS low",
        "double(so_far) / total AS high",
    )
    end_state = create_local_dataframe(
        model.sparkSession,
        [(*[END_MARKER] * len(context_cols), BOUNDARY, 0.0, 1.0)],
        ranges.schema.toDDL(),
    )
    return cut_lineage(ranges.union(end_state).hint("rebalance"))


def _sample_next_token(
    passages: DataFrame, transitions: DataFrame, context_cols: Sequence[str], seed: int
) -> DataFrame:
    """Sample the next token for every passage, broadcasting the passages to avoid shuffling the model."""
    uniform = f"shiftrightunsigned(xxhash64({seed}, passage_no, n_tokens), 11) / double({2**53})"
    sampled = transitions.join(broadcast(passages), list(context_cols)).filter(
        f"low <= {uniform} AND {uniform} < high"
    )
    is_end = f"token = '{BOUNDARY}'"
    next_context = [
        f"if({is_end}, '{END_MARKER}', {source}) AS {name}"
        for name, source in zip(context_cols, [*context_cols[1:], "token"])
    ]
    return sampled.selectExpr(
        "passage_no",
        "passage || ' ' || token AS passage",
        f"n_tokens + if({is_end}, 0, 1) AS n_tokens",
        *next_context,
    )
