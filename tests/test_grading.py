"""Tests for grading unseen essays (submitted, streamed or generated) and for the end-to-end study."""

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from gradeloom.operators.distribution import create_local_dataframe
from gradeloom.operators.text_model import draw_passages, fit_ngrams
from gradeloom.plans import probe, probe_sql
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    fail,
    read_rows,
    run_sql,
    collect_tuples,
    write_table,
    write_tables,
)

RESOURCE_TABLES = ("lexicon", "grammar_rules", "lemmas", "stop_words", "word_vectors")


def copy_tables(data_dir: str, target_dir: Path, **overrides: list[tuple]) -> str:
    """Copy `RESOURCE_TABLES` from `data_dir` to `target_dir`, adding or replacing the tables in `overrides`."""
    tables = {
        name: [tuple(row.values()) for row in read_rows(data_dir, name)]
        for name in RESOURCE_TABLES
    }
    return write_tables(target_dir, **tables | overrides)


def distinct_submissions(data_dir: str) -> list[tuple]:
    return sorted(
        {tuple(row.values())[:4] for row in read_rows(data_dir, "new_essays")}
    )


class ReferenceGrader:
    """Reference grader that fits per-topic models in memory on features computed with SQL."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.rows = plain.read_training_set(data_dir)
        self.models = plain.fit_ridge_by_group(self.rows, "essay_set")
        self.essays = pd.DataFrame(read_rows(data_dir, "essays"))
        self.scales = (
            self.essays.groupby("essay_set").domain1_score.describe().fillna(0)
        )

    def scores(self, topic: int, features) -> tuple[float, float]:
        intercept, weights = self.models[topic]
        z_score = intercept + weights @ features
        return z_score, z_score * self.scales["std"][topic] + self.scales["mean"][topic]

    def whole_grade(self, topic: int, raw_score: float | None) -> int | None:
        if raw_score is None:
            return None
        return round(
            np.clip(raw_score, self.scales["min"][topic], self.scales["max"][topic])
        )

    def grade(self, texts: list[tuple[int, str | None]], work_dir: Path) -> list[tuple]:
        """Return (status, z_score, raw_score) for each (topic, text) pair."""
        essay_rows = [
            (essay_id, topic, text, 0, 0, 0)
            for essay_id, (topic, text) in enumerate(texts)
        ]
        tables_dir = copy_tables(self.data_dir, work_dir, essays=essay_rows)
        features = plain.read_training_set(tables_dir).set_index("essay_id").features
        return [
            (
                ("ok", *self.scores(topic, features[essay_id]))
                if text is not None and topic in self.models
                else ("no_text" if text is None else "no_model", None, None)
            )
            for essay_id, (topic, text) in enumerate(texts)
        ]


def test_passages_match_ngram_model_and_probe_scores_match_reference(
    spark, sample, tmp_path, monkeypatch
):
    trigrams = {row[:3] for row in run_sql(probe_sql.EXEMPLAR_TRIGRAMS, sample)[1]}
    passages = sorted(collect_tuples(probe.generate_passages(spark, sample)))
    assert [passage_no for passage_no, *_ in passages] == list(range(1, 11))
    for _, passage, n_tokens in passages:
        assert len(passage.split(" ")) == n_tokens <= 50
        padded = ["", "", *passage.split(" "), *[""] * (n_tokens < 50)]
        assert set(zip(padded, padded[1:], padded[2:])) <= trigrams

    essay = " ".join(passage for _, passage, _ in passages)
    work_dir = tmp_path / "work"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(probe, "featurize", fail)
        probe.generate_and_score_probe(spark, sample, work_dir)
    assert next(work_dir.glob("probe_text/*/1_1.txt")).read_text() == essay + "\n"

    monkeypatch.setattr(probe, "draw_passages", fail)
    ((_, *expected_scores),) = ReferenceGrader(sample).grade(
        [(1, essay)], tmp_path / "probe"
    )
    graded = collect_tuples(probe.generate_and_score_probe(spark, sample, work_dir))
    assert_same_rows(
        graded, [(1, 1, essay, len(essay.split()), *expected_scores)], 1e-6
    )


def test_passages_do_not_depend_on_partitioning(spark, awkward, request):
    model = probe.exemplar_text_model(spark, awkward)
    passages = collect_tuples(draw_passages(model, count=30, max_tokens=7))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        collect_tuples(draw_passages(model.repartition(3), count=30, max_tokens=7)),
        passages,
    )


def test_half_temperature_squares_sampling_odds(spark):
    model = fit_ngrams(
        create_local_dataframe(spark, [("a",), ("a",), ("b",)], "essay string"), order=2
    )
    passage_counts = Counter(
        passage for _, passage, _ in collect_tuples(draw_passages(model, count=2_000))
    )
    assert passage_counts["a"] / passage_counts.total() == pytest.approx(0.8, abs=0.03)
