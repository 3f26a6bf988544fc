import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gradeloom.llm import jobs
from gradeloom.llm.sharding import SlotMapStore, assign_slots
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, read_rows, collect_tuples


def test_sample_is_split_into_40_balanced_shards(spark, sample):
    layout = jobs.shard_layout(spark, sample).toPandas()
    encoded = {
        row["doc_id"]: row["text"].encode() for row in read_rows(sample, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded.items()
    ]
    assert_same_rows(layout.iloc[:, :4].values.tolist(), expected)
    by_shard = layout.groupby("shard")
    expected_sizes = dict.fromkeys(range(40), layout["size"].sum() / 40)
    assert by_shard["size"].sum().to_dict() == pytest.approx(expected_sizes, rel=0.01)
    assert all(sorted(group.slot) == list(range(len(group))) for _, group in by_shard)


@pytest.mark.parametrize("n_shards", [39, 40, 41, 80])
def test_rebalancing_keeps_data_movement_near_minimum(n_shards):
    sizes = np.random.default_rng(0).gamma(5, 1_000, 8_192).astype(int)
    before = assign_slots(sizes.tolist(), 40)
    after = assign_slots(sizes.tolist(), n_shards, before, tolerance=0.01)
    assert np.bincount(after, sizes) == pytest.approx(
        np.full(n_shards, sizes.sum() / n_shards), rel=0.02
    )
    assert sizes[np.not_equal(before, after)].sum() <= 1.2 * sizes.sum() * abs(
        n_shards - 40
    ) / max(n_shards, 40)


def test_store_retains_versions_and_reports_moved_slots(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *["one text, very many times"] * 1_500,
        *("x" * rng.randrange(200) for _ in range(1_500)),
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, "no id"), (3, "one")])
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    assert (store.rebalance(docs_df, 4), store.rebalance(docs_df, 5)) == (1, 2)
    old_map, new_map = (
        dict(
            collect_tuples(
                store.assign(docs_df, version).select("virtual_slot", "shard")
            )
        )
        for version in (1, 2)
    )
    expected_moves = {
        (slot, old_map[slot], new_map[slot])
        for slot in old_map
        if old_map[slot] != new_map[slot]
    }
    assert {row[:3] for row in collect_tuples(store.moves(1, 2))} == expected_moves

    store.write(docs_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(collect_tuples(written_df.select("doc_id", "text"))) == Counter(
        collect_tuples(docs_df.select("doc_id", "text"))
    )
    assert dict(collect_tuples(written_df.select("virtual_slot", "shard"))) == new_map


def test_empty_input_produces_complete_slot_map(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path), n_slots=12)
    assert store.assign(
        documents(spark, []), store.rebalance(documents(spark, []), 3)
    ).isEmpty()
    assert Counter(store.shards()) == {0: 4, 1: 4, 2: 4}
