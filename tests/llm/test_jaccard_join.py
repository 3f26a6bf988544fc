import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from gradeloom.llm import circles, jobs
from gradeloom.llm.components import connected_components
from gradeloom.llm.exchange import ShuffleConfig, concatenate
from gradeloom.llm.jaccard_join import (
    JaccardJoin,
    find_shared_postings,
    drop_near_duplicates,
)
from gradeloom.llm.partenum import POSTING_DTYPE, PartEnum, shingle_sets
from gradeloom.operators.distribution import create_local_dataframe
from tests.llm import brute_force as plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, collect_tuples

# Sample every document, treat keys with three documents as hot, and use buckets small enough to need two shuffles.
SMALL_SCALE_TUNING = ShuffleConfig(
    bucket_bytes=200_000, fan_out=4, sample_one_in=1, hot_documents=3
)


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate near-threshold groups, an edit chain, many exact duplicates, and texts dominated by a shared passage."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(rng, 30)] * 40]
    for n_words in (6, 12, 25, 60, 150, 2_000):
        base_text = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 1 + n_words // 45))
            for _ in range(12)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1][:2_000], 2))
    passage = generate_text(rng, 80)
    texts += [f"{generate_text(rng, rng.randint(1, 25))} {passage}" for _ in range(50)]
    return dict(zip(rng.sample(range(-50, 1_000), len(texts)), texts))


def expected_groups(
    texts: dict[int, str | None], n: int, threshold: float
) -> list[tuple]:
    roots = plain.components(texts, plain.similar_pairs(texts, n, threshold))
    return [
        (doc_id, len(plain.shingles(text, n)), roots[doc_id])
        for doc_id, text in texts.items()
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
@pytest.mark.parametrize("seed", range(4))
def test_similar_sets_share_a_signature_after_pruning(seed, threshold):
    texts = generate_near_duplicates(seed)
    scheme = PartEnum(Fraction(str(threshold)))
    n = 1 + seed
    sets = shingle_sets(pa.array(texts.values(), pa.string()), n)
    postings = concatenate(
        [scheme.postings(np.array(list(texts)), *sets, offset) for offset in (0, 1)],
        POSTING_DTYPE,
    )
    shared = find_shared_postings(
        postings, np.empty(0, np.uint64), np.empty(0, np.int64)
    )
    signatures = {doc_id: set() for doc_id in texts}
    for posting in shared[
        scheme.needed(
            shared["doc_id"], shared["size"], shared["slot"], shared["rarity"]
        )
    ]:
        signatures[posting["doc_id"]].add((posting["leader"], posting["rarity"]))
    assert [
        (a, b)
        for a, b in plain.similar_pairs(texts, n, threshold)
        if not signatures[a] & signatures[b]
    ] == []


def test_document_groups_match_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    assert_same_rows(
        collect_tuples(jobs.similar_document_groups(spark, sample)),
        expected_groups(texts, 3, 0.9),
    )


def test_join_matches_brute_force_with_hot_signatures_and_no_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(circles, "MEMBERS_PER_SALT", 4)
    texts = generate_near_duplicates(7)
    join = JaccardJoin(documents(spark, texts.items()), tuning=SMALL_SCALE_TUNING)
    assert_same_rows(collect_tuples(join.components()), expected_groups(texts, 5, 0.8))
    representatives = {
        doc_id: texts[doc_id] for *_, doc_id in collect_tuples(join.members)
    }
    assert sorted(collect_tuples(join.links())) == sorted(
        plain.similar_pairs(representatives, 5, 0.8)
    )


def test_drop_near_duplicates_keeps_lowest_id_with_inclusive_threshold(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "a b c x"),
        (3, "a b c x"),
        (4, None),
        (5, None),
        (6, " "),
    ]
    docs = documents(spark, [*rows, (None, "a b c d"), (None, "a b c d")])
    deduplicated = drop_near_duplicates(docs, shingle_words=1)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_tuples(deduplicated.select("doc_id")), key=str) == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_connected_components_on_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(1_000), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[200:]),
    ]
    roots = dict(
        collect_tuples(
            connected_components(
                create_local_dataframe(spark, edges, "a long, b long"),
                links_per_task=100,
            )
        )
    )
    assert roots == {
        node: root
        for node, root in plain.components(nodes, edges).items()
        if node != root
    }
