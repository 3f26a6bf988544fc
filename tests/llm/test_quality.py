import random
from collections import Counter

import pytest

from gradeloom.llm import jobs
from gradeloom.llm.quality import COUNTS, Rule, evaluate_quality
from tests.llm import brute_force as plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, read_rows, collect_tuples


def expected_quality_counts(text: str | None) -> tuple[int, ...]:
    words = plain.split_words(text)
    lines = [line for line in (text or "").split("\n") if plain.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_counts_match_reference_and_verdicts_match_labels(spark, sample):
    verdicts_df = jobs.quality_verdicts(spark, sample)
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and "ENSURE_REQUIREMENTS" not in plan
    )

    results_by_doc = {doc_id: row for doc_id, *row in collect_tuples(verdicts_df)}
    for row in read_rows(sample, "documents"):
        counts = expected_quality_counts(row["text"])
        assert results_by_doc[row["doc_id"]][:6] == [
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        ]
    for label in read_rows(sample, "labels"):
        base_failed, kept, _ = results_by_doc[label["doc_id"]][5:]
        assert kept == (label["quality"] == 1 and not base_failed)


def test_counts_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices([*"  \n\n\rab#é", "a b"], k=length))
        for length in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(rng, 60_000)]
    rows = [*enumerate(texts), (None, "a a a a"), (None, "a a a a")]
    counts_df = evaluate_quality(documents(spark, rows)).select("doc_id", *COUNTS)
    assert_same_rows(
        collect_tuples(counts_df),
        [(doc_id, *expected_quality_counts(text)) for doc_id, text in rows],
    )


def test_each_rule_flags_only_its_own_violation(spark):
    valid_text = generate_text(random.Random(1), 200)
    failing_texts = {
        "n_words": valid_text[:100],
        "repeat_word_share": valid_text * 2,
        "mean_word_length": valid_text + "x" * 2_000,
        "symbols_per_word": valid_text + "#" * 30,
        "letter_word_share": valid_text
        + "".join(f" {number}" for number in range(100, 200)),
        "stop_word_share": " ".join(f"{word}x" for word in valid_text.split()),
        "dup_line_share": valid_text + "\nmenu" * 30,
        "bullet_line_share": "- " + valid_text.replace("\n", "\n• "),
        "ellipsis_line_share": valid_text.replace("\n", "..\n") + "…",
    }
    verdicts_df = evaluate_quality(
        documents(spark, enumerate([valid_text, *failing_texts.values()]))
    ).select("doc_id", "failed_rules", "kept")
    assert [row[1:] for row in sorted(collect_tuples(verdicts_df))] == [
        ([], True),
        *(([name], False) for name in failing_texts),
    ]


def test_handles_custom_rules_empty_input_and_unknown_signal(spark):
    docs_df = documents(spark, [(1, "a"), (2, "a b"), (3, "a b c")])
    assert collect_tuples(
        evaluate_quality(docs_df, [Rule("n_words", 2, 2)])
        .filter("kept")
        .select("doc_id")
    ) == [(2,)]
    assert evaluate_quality(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="No signal is called"):
        evaluate_quality(docs_df, [Rule("beauty", least=1)])
