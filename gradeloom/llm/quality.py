"""Heuristic quality rules: a table of thresholds compiled into Spark expressions.

The rules need no shuffle or Python UDFs, so they also work on streaming DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from gradeloom.llm.arrays import WORD


class Rule(NamedTuple):
    """A document passes if its `signal` is within the inclusive bounds. None means unbounded on that side."""

    signal: str
    least: float | None = None
    most: float | None = None


# Reject documents that are too short or too repetitive to be useful.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_share", most=0.5))
# Adapted from the filters of Rae et al. (2021), using a stop word ratio instead of a count and a looser
# duplicate line threshold so that a short text can repeat a line.
PROSE_RULES = (
    Rule("mean_word_length", least=3, most=10),
    Rule("symbols_per_word", most=0.1),
    Rule("letter_word_share", least=0.8),
    Rule("stop_word_share", least=0.03),
    Rule("dup_line_share", most=0.5),
    Rule("bullet_line_share", most=0.9),
    Rule("ellipsis_line_share", most=0.3),
)
# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the be to of and that have with a in is it for as was on by are this from
    der die und den von zu das mit sich des auf ist im dem nicht ein eine als
    le la les de du et un une est en que qui dans pour pas par sur au avec
    el los las del y se por con no una su para es al lo como
    """.split())
SYMBOL = "[#*$%&|<>]"
BULLET_LINE = r"^\s*[-*•‣◦]"
ELLIPSIS_LINE = r"(\.\.\.|…)\s*$"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality signals for each document and check them against the rules.

    Returns one row per input row: doc_id, the `COUNTS` columns, the ratio signals, `failed_rules` (the names of
    out-of-bounds signals) and `kept`. Null text is treated as empty, and ratios with a zero denominator are 0.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    words = regexp_extract_all(text, lit(WORD), 0)
    # Use a separate projection so each text is split only once, however many signals use its words and lines.
    tokenised = docs.select(
        "doc_id", text.alias("text"), words.alias("words"), lines.alias("lines")
    )
    counts = tokenised.select(
        "doc_id",
        *(n.cast("long").alias(name) for name, n in _count_columns(stop_words).items()),
    )

    signals = {name: col(name) for name in COUNTS} | _ratio_columns()
    failed = compile_rules(rules, signals)
    signal_columns = (signal.alias(name) for name, signal in signals.items())
    return counts.select(
        "doc_id",
        *signal_columns,
        failed.alias("failed_rules"),
        (size(failed) == 0).alias("kept"),
    )


def compile_rules(rules: Sequence[Rule], signals: dict[str, Column]) -> Column:
    """Compile the rules into a single array expression listing the signals that violate a rule."""
    violations = []
    for name, lower, upper in rules:
        if name not in signals:
            raise ValueError(
                f"No signal is called {name}; choose from {', '.join(signals)}."
            )
        bounds = float("-inf") if lower is None else lower, (
            float("inf") if upper is None else upper
        )
        violations.append(when(~signals[name].between(*bounds), name))
    return array_compact(array(*violations).cast("array<string>"))


def _count_columns(stop_words: Sequence[str]) -> dict[str, Column]:
    def count_matching(column: str, predicate) -> Column:
        return size(F.filter(column, predicate))

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    return {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_trigrams(col("words")),
        "n_letter_words": count_matching("words", lambda word: word.rlike(r"\p{L}")),
        "n_stop_words": count_matching(
            "words", lambda word: word.isin(stop_word_variants)
        ),
        "n_bullet_lines": count_matching("lines", lambda line: line.rlike(BULLET_LINE)),
        "n_ellipsis_lines": count_matching(
            "lines", lambda line: line.rlike(ELLIPSIS_LINE)
        ),
    }


def _ratio_columns() -> dict[str, Column]:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "letter_word_share": ("n_letter_words", "n_words"),
        "stop_word_share": ("n_stop_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "bullet_line_share": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    }
    return {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in ratios.items()
    }


def _words_in_repeated_trigrams(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting the trigrams to make duplicates adjacent."""

    def get_duplicate_positions(left: Column, right: Column) -> Column:
        is_duplicate = (
            (left["a"] == right["a"])
            & (left["b"] == right["b"])
            & (left["c"] == right["c"])
        )
        return when(
            is_duplicate,
            array(*(trigram["at"] + i for trigram in (left, right) for i in range(3))),
        )

    def count_duplicate_positions(trigrams: Column) -> Column:
        positions = zip_with(
            trigrams, F.slice(trigrams, 2, size(trigrams)), get_duplicate_positions
        )
        return size(array_distinct(flatten(array_compact(positions))))

    n_trigrams = size(words) - 2
    shifted_words = (
        F.slice(words, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    )
    sorted_trigrams = sort_array(
        arrays_zip(*shifted_words, sequence(lit(1), n_trigrams).alias("at"))
    )
    # The single-element array binds the sorted trigrams to a lambda variable, so the sort is evaluated only once.
    return when(
        n_trigrams > 1, transform(array(sorted_trigrams), count_duplicate_positions)[0]
    ).otherwise(0)
