"""Tests for subword tokenization, compressed token files and sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeloom.llm import jobs, packing, subwords
from gradeloom.llm.arrays import word_bounds
from gradeloom.llm.pair_grammar import compress
from gradeloom.llm.token_files import TokenStore
from gradeloom.llm.word_cache import KEY_BYTES, WordCache
from tests.llm import brute_force as plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, read_rows, collect_tuples

EDGE_CASE_ROWS = [
    (None, "no id"),
    (-7, generate_text(random.Random(0), 5_000)),
    *enumerate(EDGE_CASE_TEXTS),
    *[(99, "twice")] * 2,
]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, wordwise):
    monkeypatch.setattr(subwords, "CACHED_WORDS", 50)
    tokenizer_json = Path(plain.tokenizer_path(name)).read_text()
    rng = random.Random(0)
    assert subwords.is_wordwise(tokenizer_json) == wordwise
    encoder = subwords.Encoder(tokenizer_json, wordwise)
    fragments = [
        *"  \n\x0b\x1c\x85 ..,,'!1aBsTÉΣ̸́<😀",
        "Word",
        "'re",
        "<|endoftext|>",
        "<|",
        "ENDOFTEXT|>",
    ]
    fragments += [*"JHàíß?|>\u030c\u0331", "<|endOftext|>", *"ÀÅÜÞþÿ×÷\u0304\u0323\x00"]
    for _ in range(5):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)),
        ]
        ids, offsets = encoder.encode(pa.array(texts), 7)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            plain.token_ids(t, 7, name) for t in texts
        ]


@pytest.mark.parametrize("capacity", [10, 500_000], ids=["overflowing", "roomy"])
def test_word_cache_avoids_collisions_and_caches_short_words(capacity):
    similar_words = [
        b"a" * length + suffix
        for length in range(1, 2 * KEY_BYTES)
        for suffix in (b"", b"\x00", b"b", b"\xff")
    ]
    words = [*similar_words, *(b"%d" % number for number in range(40_000))] * 2
    call_counts = Counter()

    def encode_word(word: bytes) -> list[int]:
        call_counts[word] += 1
        return list(word)

    data = np.frombuffer(b" ".join(words), np.uint8)
    ids, counts = WordCache(capacity).encode(
        data, *word_bounds(data, np.array([0])), encode_word
    )
    assert (ids.tolist(), counts.tolist()) == (
        list(b"".join(words)),
        list(map(len, words)),
    )
    assert max(n for word, n in call_counts.items() if len(word) < KEY_BYTES) == (
        1 if capacity > len(words) else 2
    )


@settings(deadline=None, database=None)
@given(
    phrase=st.lists(st.sampled_from([0, 1, 2, 49_407]), max_size=60),
    repeats=st.integers(1, 40),
    start=st.integers(0, 500),
    length=st.integers(0, 500),
)
def test_grammar_compression_round_trips_any_range(phrase, repeats, start, length):
    ids = phrase * repeats + phrase[::-1]
    grammar = compress(np.array(ids, np.uint32))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, start + length).tolist() == ids[start : start + length]


@pytest.mark.parametrize("phrase", [[5], list(range(100))])
def test_repeated_phrases_compress_into_nested_rules(phrase):
    grammar = compress(np.tile(phrase, 20_000 // len(phrase)))
    assert len(grammar.sequence) + 3 * len(grammar.rules) < 400


def test_token_file_index_matches_reference_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids_by_doc = dict(
        sorted(
            (row["doc_id"], plain.token_ids(row["text"], 1))
            for row in read_rows(data_dir, "documents")
        )
    )
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), plain.checksum(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert_same_rows(collect_tuples(jobs.token_file_index(spark, data_dir)), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_token_store_round_trips_documents_and_ranges(
    spark, tmp_path, as_if_huge, rows
):
    TokenStore(spark, str(tmp_path)).write(documents(spark, rows), shard_tokens=40)
    store = TokenStore(spark, str(tmp_path))
    expected = [(doc_id, plain.token_ids(text, 1)) for doc_id, text in rows]
    sorted_rows = sorted(collect_tuples(store.documents()), key=lambda row: row[1])
    assert [
        (doc_id, unpack_token_ids(ids)) for doc_id, *_, ids in sorted_rows
    ] == expected
    stream = [token for _, ids in expected for token in ids]
    for start, stop in [(777, 790), (1, len(stream) - 5), (10**9, 10**10)]:
        assert (
            unpack_token_ids(
                b"".join(
                    ids
                    for _, ids in sorted(collect_tuples(store.read_range(start, stop)))
                )
            )
            == stream[start:stop]
        )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_histogram_packing_matches_worst_fit_decreasing(histogram):
    loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if loads and min(loads) + length <= 30:
            loads[loads.index(min(loads))] += length
        else:
            loads.append(length)
    patterns = packing.plan_packs(histogram, 30)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.n_packs)
    ) == sorted(loads)
    packed_counts = [
        Counter({length: n * pattern.n_packs})
        for pattern in patterns
        for length, n in pattern.runs
    ]
    assert sum(packed_counts, Counter()) == histogram


def test_sample_is_packed_with_under_one_percent_padding(spark, sample):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_tuples(jobs.packed_pieces(spark, sample)):
        by_document[doc_id].append((start, length, checksum, doc_tokens))
        by_sequence[sequence_id].append((offset, length))
    for row in read_rows(sample, "documents"):
        ids = plain.token_ids(row["text"], 2)
        pieces_by_start = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected = [
            (start, len(piece), plain.checksum(piece), len(ids))
            for start, piece in pieces_by_start.items()
        ]
        assert sorted(by_document[row["doc_id"]]) == expected

    assert sorted(by_sequence) == list(range(len(by_sequence)))
    padding = 0
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 4096
        )
        padding += 4096 - sum(lengths)
    assert padding < 0.01 * 4096 * len(by_sequence)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_sequences_contain_each_piece_exactly_once(spark, as_if_huge, rows):
    packed_df = packing.pack_pieces(
        packing.cut_pieces(documents(spark, rows), capacity=64), capacity=64
    )
    actual = Counter()
    for _, ids, doc_ids, lengths in collect_tuples(
        packing.assemble_sequences(packed_df, capacity=64, pad_id=9)
    ):
        *pieces, padding = np.split(unpack_token_ids(ids), np.cumsum(lengths))
        assert padding.tolist() == [9] * (64 - sum(lengths))
        actual.update(zip(doc_ids, (tuple(piece.tolist()) for piece in pieces)))
    encoded = [(doc_id, plain.token_ids(text, 2)) for doc_id, text in rows]
    expected = [
        (doc_id, tuple(ids[start : start + 64]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert actual == Counter(expected)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.plan_packs({9: 1}, 8)
