import random
from collections import Counter

import pytest

import corpus_pipeline
from gradeloom.sources.workspace import Workspace
from tests.llm import brute_force as plain
from tests.llm.corpora import SYLLABLES, documents, apply_random_edits, generate_text
from tests.support import fail, collect_tuples


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 20
    clean_rows = [
        (doc_id, generate_text(rng, 200, lang), lang, "abcd"[doc_id % 4])
        for doc_id, lang in enumerate(languages)
    ]
    clean_rows += [
        (60, generate_text(rng, 6_000), None, None),
        (None, generate_text(rng, 90), "en", "a"),
    ]
    invalid_rows = [
        (70, None, "en", "a"),
        (71, "", "en", "a"),
        (72, "12 34 !!", None, None),
    ]
    duplicate_rows = [
        clean_rows[1],
        (80, *clean_rows[0][1:]),
        (81, apply_random_edits(rng, clean_rows[3][1], 2), "en", "b"),
    ]
    unique_prefix = generate_text(rng, 200)
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *invalid_rows,
            *duplicate_rows,
            (90, f"{unique_prefix}|{clean_rows[6][1][:400]}", "en", "c"),
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(corpus_pipeline.packing, "cut_pieces", fail)
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    monkeypatch.setattr(corpus_pipeline.LanguageIdentifier, "fit", fail)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    workspace = Workspace(
        spark, str(tmp_path), str(tmp_path / "work"), reads=["documents"]
    )
    stage_dfs = [
        workspace.stage(name).read() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    identified, deduplicated, trimmed, mixed = (
        collect_tuples(df.select("doc_id", "text")) for df in stage_dfs
    )
    assert Counter(row[0] for row in identified) == Counter(
        [*(row[0] for row in clean_rows + duplicate_rows), 90]
    )
    assert Counter(row[0] for row in deduplicated) == Counter(
        [*(row[0] for row in clean_rows), 90]
    )
    assert dict(trimmed) == {row[0]: row[1] for row in clean_rows} | {
        90: f"{unique_prefix}|"
    }
    assert set(mixed) < set(trimmed) and 1 < max(Counter(mixed).values()) <= 3

    packed_token_counts = Counter()
    expected_token_counts = Counter()
    for doc_id, ids in collect_tuples(pieces_df.select("doc_id", "ids")):
        packed_token_counts[doc_id] += len(ids) // 4
    for doc_id, text in mixed:
        expected_token_counts[doc_id] += len(plain.token_ids(text, 2))
    assert packed_token_counts == expected_token_counts


def test_empty_input_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
