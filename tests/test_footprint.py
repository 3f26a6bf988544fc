"""Tests that shuffle volume, file sizes and Python memory usage stay bounded as tables grow."""

import re
import time
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from gradeloom.functions.batches import list_offsets
from gradeloom.operators import partials, ridge, spelling, tokens
from gradeloom.operators.distribution import (
    BROADCAST_LIMIT,
    fits_broadcast,
    join_lookup,
    create_local_dataframe,
    ensure_parallelism,
)
from gradeloom.operators.pooling import pool_vectors
from gradeloom.plans import wording
from gradeloom.session import ARROW_BATCH_BYTES_KEY, temporary_settings
from gradeloom.sources.stages import Stage
from gradeloom.sources.workspace import Workspace
from tests.support import assert_same_rows, collect_tuples, write_tables
from tests.test_scale import get_executed_plan


def make_narrow_rows(spark, n_rows: int):
    columns = [
        "id AS essay_id",
        "if(id % 2 = 0, 'a', 'b') AS embedding",
        "1 AS essay_set",
        "'train' AS split",
    ]
    return spark.range(n_rows).selectExpr(
        *columns, "array(double(id)) AS features", "double(id) AS score"
    )


def check_pooling_and_get_plan(spark, broadcast_limit: int, **options) -> str:
    """Check the pooled sums of 4-dimensional vectors under a broadcast limit and return the executed plan."""
    essays = create_local_dataframe(
        spark,
        [(1, ["a", "b", "a", "?"]), (2, ["a"]), (3, [])],
        "essay_id long, tokens array<string>",
    )
    vectors = create_local_dataframe(
        spark,
        [("a", [0.5] * 4), ("b", [-3.25] * 4)],
        "word string, vector array<double>",
    )
    with temporary_settings(spark, {BROADCAST_LIMIT: str(broadcast_limit)}):
        pooled = pool_vectors(essays, vectors, size=4, **options)
    plan = get_executed_plan(pooled)
    assert sorted(collect_tuples(pooled)) == [
        (1, 4, 3, [-2.25] * 4),
        (2, 1, 1, [0.5] * 4),
        (3, 0, 0, [0.0] * 4),
    ]
    return plan


def test_plan_has_no_join_after_pooling(spark):
    after_pooling, pooling_node, before_pooling = check_pooling_and_get_plan(
        spark, 120
    ).partition("ArrowEvalPython")
    assert pooling_node and "Join" in before_pooling and "Join" not in after_pooling


@pytest.fixture
def default_batches(spark):
    """Unset the session's Arrow batch size for the duration of the test."""
    with temporary_settings(spark, {ARROW_BATCH_BYTES_KEY: "1"}):
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
        yield


def test_arrow_batch_size_is_bounded_for_wide_rows(spark, tmp_path, default_batches):
    Workspace(spark, tmp_path)
    df = spark.range(6_000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 311) AS features"
    )
    batch_sizes = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(collect_tuples(batch_sizes))[0] < 5e6


def test_workspace_preserves_configured_arrow_batch_size(spark, tmp_path):
    with temporary_settings(spark, {ARROW_BATCH_BYTES_KEY: "12345"}):
        Workspace(spark, tmp_path)
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"


def test_partial_aggregates_are_emitted_in_bounded_batches():
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: list(func(iter([]))))
    batches = partials.map_to_partials(
        stub_df, StructType(), lambda _: [((), 1, bytes(8 * 312**2))] * 40
    )
    assert sum(map(len, batches)) == 40 and max(batch.nbytes for batch in batches) < 5e6


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_broadcast_size_check_accounts_for_half_precision(spark):
    assert "Join" not in check_pooling_and_get_plan(spark, 120, precision=np.float16)


@pytest.mark.parametrize("limit", [0, 80])
def test_half_precision_vectors_over_broadcast_limit_are_joined(spark, limit):
    assert "Join" in check_pooling_and_get_plan(spark, limit, precision=np.float16)


def make_spelling_inputs(spark):
    # The texts and misspellings are synthetic test data.
    texts = ["Caat dog, @caat zzzz caat", "cat dog " * 20, "", None, "dogg"]
    essays = create_local_dataframe(
        spark, list(enumerate(texts)), "essay_id long, essay string"
    )
    lexicon = create_local_dataframe(
        spark, [("cat", 2), ("dog", 1)], "word string, freq long"
    )
    return essays, lexicon, spelling.find_corrections(essays, lexicon)


@pytest.mark.parametrize(("limit", "joined"), [(0, True), (100, False)])
def test_corrections_are_applied_in_batches_with_or_without_broadcast(
    spark, limit, joined
):
    with temporary_settings(spark, {BROADCAST_LIMIT: str(limit)}):
        corrected = spelling.apply_fixes(*make_spelling_inputs(spark))
    assert (
        "Join" in get_executed_plan(corrected)
    ) == joined and "lambdafunction" not in get_executed_plan(corrected)
    assert sorted(collect_tuples(corrected)) == [
        (0, "cat dog, @caat zzzz cat", 3, 2),
        (1, "cat dog " * 20, 0, 0),
        (2, "", 0, 0),
        (3, None, None, None),
        (4, "dog", 1, 1),
    ]


def test_input_with_one_file_per_core_is_not_shuffled(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    input_dir = str(tmp_path / "rows")
    spark.range(n_cores, numPartitions=n_cores).write.parquet(input_dir)
    df = spark.read.parquet(input_dir)
    assert ensure_parallelism(df, "id") is df


def track_shuffle_join_rows(monkeypatch, module) -> list[int]:
    """Return a list that records the input row count of each `join_lookup` in the module too large to broadcast."""
    row_counts = []

    def join_lookup_spy(df, lookup_df, *args):
        if not fits_broadcast(lookup_df):
            row_counts.append(df.count())
        return join_lookup(df, lookup_df, *args)

    monkeypatch.setattr(module, "join_lookup", join_lookup_spy)
    return row_counts


def test_corrections_join_shuffles_only_unknown_words(spark, monkeypatch):
    shuffled_row_counts = track_shuffle_join_rows(monkeypatch, spelling)
    with temporary_settings(spark, {BROADCAST_LIMIT: "100"}):
        misspellings = spelling.locate_misspellings(*make_spelling_inputs(spark))
    assert shuffled_row_counts == [4]
    assert sorted(collect_tuples(misspellings)) == [
        (0, 0, "Caat", "cat", 1),
        (0, 16, "zzzz", None, None),
        (0, 21, "caat", "cat", 1),
        (4, 0, "dogg", "dog", 1),
    ]


def test_stages_use_zstd_compression(spark, tmp_path):
    Stage(spark, str(tmp_path)).save(spark.range(100, numPartitions=1))
    (parquet_file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"


def test_long_essays_are_lemmatized_in_bounded_batches(
    spark, tmp_path, monkeypatch, default_batches
):
    def size_limited_list_offsets(token_lists):
        if token_lists.nbytes > 5e6:
            raise MemoryError
        return list_offsets(token_lists)

    monkeypatch.setattr(tokens, "list_offsets", size_limited_list_offsets)
    monkeypatch.setattr(
        Workspace, "texts", lambda workspace: workspace.table("essays").coalesce(1)
    )
    data_dir = write_tables(
        tmp_path,
        essays=[
            (essay_id, 1, ("w" * 99 + " ") * 100, 1, 1, 1) for essay_id in range(800)
        ],
    )
    assert collect_tuples(wording.training_vocabulary(spark, data_dir)) == [
        ("w" * 99, 0, 80_000, 800)
    ]


def limit_hash_table_size(monkeypatch, module, max_size: int) -> None:
    """Make the module's tasks raise MemoryError if they build a hash table of more than `max_size` words."""

    def with_size_limit(lookup_func):
        def wrapper(words, value_set):
            if len(value_set) > max_size:
                raise MemoryError
            return lookup_func(words, value_set)

        return wrapper

    compute_stub = SimpleNamespace(
        index_in=with_size_limit(pc.index_in),
        is_in=with_size_limit(pc.is_in),
        if_else=pc.if_else,
    )
    monkeypatch.setattr(module, "pc", compute_stub)


def test_lemmatization_hashes_batch_words_instead_of_dictionaries(spark, monkeypatch):
    limit_hash_table_size(monkeypatch, tokens, 10)
    # The texts and dictionaries are synthetic test data.
    texts = ["Cats were cats, dogs", "were", "", None]
    essays = create_local_dataframe(
        spark, list(enumerate(texts)), "essay_id long, essay string"
    )
    unused_lemmas = [(f"form{i}", f"lemma{i}") for i in range(1_000)]
    lemmas = create_local_dataframe(
        spark,
        [*unused_lemmas, ("cats", "cat"), ("cat", "pet"), ("were", "be")],
        "form string, lemma string",
    )
    stop_words = create_local_dataframe(
        spark, [("Be",), *[(form,) for form, _ in unused_lemmas]], "word string"
    )
    content_words = tokens.with_content_words(essays, lemmas, stop_words).select(
        "essay_id", "tokens"
    )
    assert sorted(collect_tuples(content_words)) == [
        (0, ["cat", "cat", "dogs"]),
        (1, []),
        (2, []),
        (3, []),
    ]


def test_ridge_solver_uses_one_python_worker_per_task(spark):
    models = ridge.fit_ridge(make_narrow_rows(spark, 4), ["embedding"])
    assert get_executed_plan(models).count("MapInArrow") == 1
    assert_same_rows(
        collect_tuples(models), [("a", 2, 1 / 3, [2 / 3]), ("b", 2, 2 / 3, [2 / 3])]
    )
