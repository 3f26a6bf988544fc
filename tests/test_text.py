"""Test text functions and essay correction against examples and pure-Python references. All texts are synthetic."""

import random
import re
from functools import cache

import pytest
import regex

from gradeloom.functions.placeholders import (
    TAGS,
    blank_placeholders,
    blank_separators,
    count_tags,
)
from gradeloom.functions.text import (
    normal_tokens,
    shrink_whitespace,
    text_pieces,
    tokenize,
    word_count,
)
from gradeloom.operators import grammar
from gradeloom.operators.correction import correct_essays
from gradeloom.operators.distribution import create_local_dataframe
from gradeloom.operators.spelling import suggest_spellings
from gradeloom.operators.surface import with_surface_counts
from gradeloom.plans import language, language_sql
from gradeloom.sources.tables import SCHEMAS
from tests.awkward_tables import GRAMMAR_RULES, LEXICON
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    collect_tuples,
)

EXAMPLES = {
    "word count": (
        word_count,
        {"": 0, " a  b\tc\n": 3, "a\u00a0b": 2, "a\u200bb": 1, "a\x1fb": 2, None: None},
    ),
    "tag count": (
        lambda text: count_tags(text, ["PERSON", "DR"]),
        {"@DR1 @DRAMA @person1": 2, None: None},
    ),
    "separators": (blank_separators, {"a/b(c)": "a b c ", "\\[]{}": "     "}),
    "placeholders": (
        blank_placeholders,
        {
            "@CAPS12": " 2",
            "x @NUM": "x @NUM",
            "@NUM\ny": "@NUM\ny",
            "@NUM\r": " ",
            "@NUM@CAPS1 z": "  z",
        },
    ),
    "whole placeholders": (
        lambda text: blank_placeholders(text, True),
        {"@CAPS12, @DRAMA": " , @DRAMA"},
    ),
    "shrinking": (
        shrink_whitespace,
        {"\u3000a \r\n b\u00a0": "a b", " ": "", None: None},
    ),
    "tokens": (
        tokenize,
        {
            "(it's e-mail)!": ["(", "it's", "e-mail", ")", "!"],
            "--": ["-", "-"],
            None: [],
        },
    ),
    "normalising": (
        normal_tokens,
        {"Don't e-mail 42 Café!": ["dont", "email", "café"], None: []},
    ),
    "pieces": (
        text_pieces,
        {" a @@B c,1d@": [" ", "a", " ", "@", "@B", " ", "c", ",1", "d", "@"]},
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_text_functions_match_examples(spark, name):
    function, expected = EXAMPLES[name]
    texts_df = create_local_dataframe(
        spark, [(text,) for text in expected], "essay string"
    )
    assert dict(collect_tuples(texts_df.select("essay", function("essay")))) == expected


def test_counts_custom_tags(spark):
    essays_df = create_local_dataframe(
        spark, [("@EMAIL1 x @EMAIL2 @E @CAPS1 @A.B @AxB",)], "essay string"
    )
    counts_df = with_surface_counts(
        essays_df, {"nb_e": ["E"], "nb_email": ["EMAIL"], "nb_dotted": ["A.B"]}
    )
    assert collect_tuples(counts_df.drop("essay")) == [(7, 3, 2, 1)]


def candidates(word: str, lexicon: dict[str, int]) -> list[str]:
    """Return lexicon words within one edit, sorted by descending frequency, then lexicographically."""

    def is_within_one_edit(candidate: str) -> bool:
        prefix_len = next(
            (i for i, (a, b) in enumerate(zip(word, candidate)) if a != b),
            min(len(word), len(candidate)),
        )
        return any(
            word[prefix_len + a :] == candidate[prefix_len + b :]
            for a, b in [(1, 1), (1, 0), (0, 1)]
        )

    return sorted(
        filter(is_within_one_edit, lexicon),
        key=lambda candidate: (-lexicon[candidate], candidate),
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def ranked_candidates(
    word: str, lexicon: dict[str, int], max_edit: int
) -> list[tuple[str, int]]:
    """Return (candidate, n_edits) pairs within `max_edit` edits, best match first."""
    shortlist = (
        term
        for term in lexicon
        if abs(len(term) - len(word)) <= max_edit >= len(set(term) - set(word))
    )
    distances = {
        term: n for term in shortlist if (n := edit_distance(word, term)) <= max_edit
    }
    transposes = {
        word[:i] + word[i + 1] + word[i] + word[i + 2 :] for i in range(len(word) - 1)
    }
    return sorted(
        distances.items(),
        key=lambda item: (
            item[1],
            item[0] not in transposes,
            -lexicon[item[0]],
            item[0],
        ),
    )


@pytest.mark.parametrize("max_edit", [1, 2])
def test_suggestions_match_reference_for_dense_lexicon(spark, max_edit):
    rng = random.Random(0)
    words = {"".join(rng.choices("abéｚ𝒜", k=rng.randint(1, 6))) for _ in range(900)}
    words = sorted(
        words | {"".join(rng.choices("xy", k=rng.randint(9, 13))) for _ in range(200)}
    )
    lexicon = {
        word: rng.randint(1, 3) for word in words[::3] if len(word) not in (5, 6)
    }
    oov_candidates = {
        word: ranked_candidates(word, lexicon, max_edit)
        for word in words
        if word not in lexicon
    }
    oov_df = create_local_dataframe(
        spark, [(word,) for word in oov_candidates], "word string"
    )
    actual_df = suggest_spellings(
        oov_df,
        create_local_dataframe(spark, list(lexicon.items()), SCHEMAS["lexicon"]),
        max_edit,
    )
    expected = [
        (word, len(ranked), *(ranked[0] if ranked else (None, None)))
        for word, ranked in oov_candidates.items()
    ]
    assert_same_rows(collect_tuples(actual_df), expected)


def test_proofreading_reports_all_errors_and_saves_corrected_texts(
    spark, data_dir, tmp_path
):
    lexicon = {row["word"]: row["freq"] for row in read_rows(data_dir, "lexicon")}
    rules = sorted(tuple(row.values()) for row in read_rows(data_dir, "grammar_rules"))
    get_suggestion = cache(
        lambda word: [*ranked_candidates(word, lexicon, 2), (None, None)][0]
    )
    expected_errors, expected_texts = [], {}
    for essay in read_rows(data_dir, "essays"):
        essay_id = essay["essay_id"]
        raw_text = essay["essay"]
        text = raw_text or ""
        for word in reversed(list(regex.finditer(r"@?\p{L}+", text))):
            if word[0][0] != "@" and word[0].lower() not in lexicon:
                expected_errors.append(
                    (
                        essay_id,
                        word.start(),
                        "spelling",
                        word[0],
                        *get_suggestion(word[0].lower()),
                    )
                )
                text = (
                    text[: word.start()]
                    + (expected_errors[-1][4] or word[0])
                    + text[word.end() :]
                )
        for rule_id, pattern, replacement in rules:
            for match in re.finditer(pattern, raw_text or ""):
                expected_errors.append(
                    (
                        essay_id,
                        match.start(),
                        f"rule_{rule_id}",
                        match[0],
                        replacement,
                        None,
                    )
                )
            text = re.sub(pattern, replacement.replace("\\", "\\\\"), text)
        expected_texts[essay_id] = raw_text and text

    assert_same_rows(
        collect_tuples(language.proofread_essays(spark, data_dir, tmp_path)),
        expected_errors,
    )
    saved_df = spark.read.parquet(str(next(tmp_path.glob("proofread_texts/*/v*"))))
    assert dict(collect_tuples(saved_df.select("essay_id", "essay"))) == expected_texts


def reference_correct_text(text: str) -> tuple[str, int, int]:
    n_words = len(text.split())
    n_errors = sum(len(re.findall(rule[1], text)) for rule in GRAMMAR_RULES)
    segments = regex.split(r"(@?\p{L}+)", text)
    for i, token in list(enumerate(segments))[1::2]:
        if token[0] != "@" and token.lower() not in LEXICON:
            segments[i], n_errors = [*candidates(token.lower(), LEXICON), token][
                0
            ], n_errors + 1
    text = "".join(segments)
    for _, pattern, replacement in sorted(GRAMMAR_RULES):
        text = re.sub(pattern, replacement.replace("\\", "\\\\"), text)
    for pattern in [r"[][\\/(){}]", *(f"@{tag}." for tag in TAGS)]:
        text = re.sub(pattern, " ", text)
    return text, n_words, n_errors


def test_correction_matches_reference_for_random_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"   ,,.!$@\n\r/(1é😀",
        "i",
        "cat",
        "Dat",
        "bikke",
        "@NUM",
        "@CAPS",
        " could of ",
        "\u0301",
    ]
    texts = [
        "".join(rng.choices(fragments, k=length)) for length in [*range(400), 200_000]
    ]
    texts += ["@" * 50_000 + " dat", "1 @a" * 20_000 + " dat"]
    corrected_df = correct_essays(
        create_local_dataframe(
            spark, list(enumerate(texts)), "essay_id long, essay string"
        ),
        create_local_dataframe(spark, list(LEXICON.items()), SCHEMAS["lexicon"]),
        create_local_dataframe(spark, GRAMMAR_RULES, SCHEMAS["grammar_rules"]),
    )
    expected = [
        (essay_id, *reference_correct_text(text)) for essay_id, text in enumerate(texts)
    ]
    assert_same_rows(
        collect_tuples(
            corrected_df.select("essay_id", "essay", "nb_words", "nb_orth_error")
        ),
        expected,
    )


def test_extracts_required_literal_from_simple_patterns():
    expected = {
        " i ": " i ",
        " +,": " ,",
        r"\.{4,}": "....",
        r"\$ +": "$ ",
        "a|b": "",
        "ab?": "",
        r"\d+": "",
    }
    assert {pattern: grammar.needle(pattern) for pattern in expected} == expected


def test_every_match_contains_required_literal():
    rng = random.Random(2)
    atoms = ["a", "b", r"\.", r"\\", "."]
    operators = ["", "", "", "+", "*", "?", "{2,}", "{0,}", "+?", "|"]
    for _ in range(3_000):
        pattern = "".join(
            rng.choice(atoms) + rng.choice(operators) for _ in range(rng.randint(1, 3))
        )
        for match in re.finditer(pattern, "".join(rng.choices("ab.\\", k=60))):
            assert grammar.needle(pattern) in match.group()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (language.build_corrected_essays, language_sql.CORRECTED_ESSAYS),
        (language.grammar_rule_hits, language_sql.GRAMMAR_RULE_HITS),
    ],
    ids=["correction", "hits"],
)
def test_batched_grammar_rules_match_sql(spark, awkward, monkeypatch, job, sql):
    monkeypatch.setattr(grammar, "RULES_PER_PASS", 5)
    assert_matches_sql(job(spark, awkward), sql, awkward)
