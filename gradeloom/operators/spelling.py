"""Spell checking implemented as joins against a (word, freq) lexicon.

A word is a maximal run of letters not preceded by `@`; it is unknown if its lowercase form is not in the
lexicon. Each distinct unknown word is corrected once for the whole corpus.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    levenshtein,
    lit,
    lower,
    split,
    when,
)

from gradeloom.functions.batches import list_offsets
from gradeloom.functions.text import (
    LETTER_RUN,
    letter_runs,
    matches_with_offsets,
    text_pieces,
)
from gradeloom.operators.distribution import (
    broadcast_limit,
    fan_out,
    fits_broadcast,
    join_lookup,
)
from gradeloom.sources.storage import cut_lineage

# Prefix length for candidate lookup. It bounds the number of deletion variants regardless of word length.
INDEXED_LETTERS = 10
FIXED_SCHEMA = "essay string, n_unknown_words int, n_replaced int"


def unknown_words(
    essays: DataFrame, lexicon: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return one row per occurrence of an unknown word, with the essay's `keep` columns and the lowercased `word`."""
    words = _explode_words(essays, keep).select(*keep, lower("written").alias("word"))
    return join_lookup(words, lexicon, ["word"], keep, "anti")


def suggest_spellings(
    words: DataFrame, lexicon: DataFrame, max_edit: int = 1
) -> DataFrame:
    """Add `n_candidates`, `suggestion` and `n_edits` to distinct rows with an unknown `word`.

    Candidates are lexicon words within Levenshtein distance `max_edit`; without any, `suggestion` and `n_edits`
    are null. The closest is suggested, with ties broken by adjacent transposition, then highest frequency, then
    code point order. Two words within that distance, and also their prefixes, match after deleting at most
    `max_edit` letters from each (Bocek, Hunt and Stiller 2007), so an equi-join finds every candidate.
    """
    variants = f"array(left(word, {INDEXED_LETTERS}))"
    for _ in range(max_edit):
        deletions = "whole -> transform(sequence(1, length(whole) + 1), at -> overlay(whole, '', at, 1))"
        variants = f"array_distinct(flatten(transform({variants}, {deletions})))"
    word_variants = fan_out(words, "word").selectExpr(
        "*", f"explode({variants}) AS variant"
    )
    lexicon_variants = lexicon.selectExpr(
        "word AS candidate", "freq", f"explode({variants}) AS offer"
    )
    is_transposition = """n_edits = 2 AND length(word) = length(candidate) AND exists(
        sequence(1, length(word) - 1), at -> overlay(word, reverse(substr(word, at, 2)), at, 2) = candidate)"""
    is_near = f"abs(length(word) - length(candidate)) <= {max_edit} AND levenshtein(word, candidate) <= {max_edit}"
    sort_key = f"if(candidate IS NULL, NULL, struct(n_edits, NOT ({is_transposition}), ~freq, candidate))"
    return (
        word_variants.join(
            lexicon_variants, expr(f"variant = offer AND {is_near}"), "left"
        )
        .withColumn("n_edits", levenshtein("word", "candidate"))
        .groupBy(words.columns)
        .agg(
            expr("size(collect_set(candidate)) AS n_candidates"),
            expr(f"min_by(candidate, {sort_key}) AS suggestion"),
            expr("min(n_edits) AS n_edits"),
        )
    )


def list_misspellings(essays: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each unknown word with its occurrence count `n`, `n_essays`, `n_candidates` and `suggestion`."""
    per_essay = (
        unknown_words(essays, lexicon, ["essay_id"]).groupBy("essay_id", "word").count()
    )
    counts = per_essay.groupBy("word").agg(
        F.sum("count").alias("n"), count("*").alias("n_essays")
    )
    return suggest_spellings(counts, lexicon).drop("n_edits")


def find_corrections(
    essays: DataFrame, lexicon: DataFrame, max_edit: int = 1
) -> DataFrame:
    """Materialize a table of distinct unknown words as `written`, with nullable `suggestion` and `n_edits`."""
    spellings = (
        _explode_words(essays, []).distinct().withColumn("word", lower("written"))
    )
    # Avoid an anti join: Spark would push it below the distinct, where frequent words cause skew.
    unknown = (
        spellings.join(lexicon, "word", "left")
        .filter("freq IS NULL")
        .select(spellings.columns)
    )
    return cut_lineage(
        suggest_spellings(unknown, lexicon, max_edit).select(
            "written", "suggestion", "n_edits"
        )
    )


def apply_fixes(
    essays: DataFrame,
    lexicon: DataFrame,
    corrections: DataFrame,
    key: Sequence[str] = ("essay_id",),
) -> DataFrame:
    """Replace unknown words in `essay` with their suggestions, and add `n_unknown_words` and `n_replaced`.

    If the `find_corrections` table fits the broadcast limit, texts are rewritten per row without a shuffle.
    Otherwise, unknown words are joined to their corrections and then back to the essays on `key`, which must
    be unique. A null text yields null outputs.
    """
    if _fits_in_broadcast(corrections):
        corrected = essays.withColumn("_fixed", _fix_by_broadcast(corrections))
    else:
        corrected = _fix_by_join(essays, lexicon, corrections, key)
    has_text = col("essay").isNotNull()
    output_cols = {
        name: when(has_text, col("_fixed")[name])
        for name in ("essay", "n_unknown_words", "n_replaced")
    }
    return corrected.withColumns(output_cols).drop("_fixed")


def locate_misspellings(
    essays: DataFrame,
    lexicon: DataFrame,
    corrections: DataFrame,
    key: Sequence[str] = ("essay_id",),
) -> DataFrame:
    """Return (key, starts_at, found, suggestion, n_edits) for each occurrence of a word in `corrections`."""
    separators = split(coalesce("essay", lit("")), LETTER_RUN)
    tokenized = essays.select(
        *key, letter_runs("essay").alias("runs"), separators.alias("gaps")
    )
    words = tokenized.select(*key, inline(matches_with_offsets("runs", "gaps"))).filter(
        "NOT startswith(found, '@')"
    )
    return _join_fixes(
        words.withColumn("written", col("found")), lexicon, corrections, key
    ).drop("written")


def _explode_words(essays: DataFrame, keep: Sequence[str]) -> DataFrame:
    words = essays.select(*keep, explode(letter_runs("essay")).alias("written"))
    return words.filter("NOT startswith(written, '@')")


def _fits_in_broadcast(corrections: DataFrame) -> bool:
    """Check the broadcast limit, counting only the two Arrow columns since workers build no hash table of them."""
    n_bytes = corrections.selectExpr(
        "coalesce(sum(8L + octet_length(concat_ws('', written, suggestion))), 0)"
    ).first()[0]
    return n_bytes <= broadcast_limit(corrections.sparkSession)


def _join_fixes(
    words: DataFrame, lexicon: DataFrame, corrections: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join unknown `written` words to corrections. Known words (nearly all rows) are dropped before any shuffle."""
    if not fits_broadcast(corrections):
        unknown = join_lookup(
            words.withColumn("word", lower("written")), lexicon, ["word"], key, "anti"
        )
        words = cut_lineage(unknown.drop("word"))
    return join_lookup(words, corrections, ["written"], key)


def _fix_by_broadcast(corrections: DataFrame) -> Column:
    lookup_bc = corrections.sparkSession.sparkContext.broadcast(
        corrections.select("written", "suggestion").toArrow()
    )

    @arrow_udf(FIXED_SCHEMA)
    def correct_spelling(token_lists: pa.Array) -> pa.Array:
        return _replace_misspellings(token_lists, *lookup_bc.value.columns)

    return correct_spelling(text_pieces("essay"))


def _fix_by_join(
    essays: DataFrame, lexicon: DataFrame, corrections: DataFrame, key: Sequence[str]
) -> DataFrame:
    @arrow_udf(FIXED_SCHEMA)
    def correct_spelling(token_lists: pa.Array, correction_lists: pa.Array) -> pa.Array:
        return _replace_misspellings(
            token_lists, *pa.chunked_array([correction_lists.flatten()]).flatten()
        )

    unknown = _join_fixes(_explode_words(essays, key), lexicon, corrections, key)
    essay_corrections = unknown.groupBy(*key).agg(
        expr("collect_list(struct(written, suggestion)) AS _found")
    )
    joined = essays.join(essay_corrections, list(key), "left")
    return joined.withColumn(
        "_fixed", correct_spelling(text_pieces("essay"), "_found")
    ).drop("_found")


def _replace_misspellings(
    token_lists: pa.ListArray, written: pa.ChunkedArray, suggested: pa.ChunkedArray
) -> pa.StructArray:
    """Return a `FIXED_SCHEMA` struct per tokenized text. The corrections must cover all of the unknown words."""
    tokens = token_lists.flatten().dictionary_encode()
    offsets = list_offsets(token_lists)
    in_batch = pc.is_in(written, tokens.dictionary)
    indices = pc.index_in(tokens.dictionary, written.filter(in_batch).combine_chunks())
    suggestions = suggested.filter(in_batch).combine_chunks().take(indices)
    corrected = pc.coalesce(suggestions, tokens.dictionary).take(tokens.indices)
    positions = (
        np.flatnonzero(np.asarray(array.is_valid().take(tokens.indices)))
        for array in (indices, suggestions)
    )
    counts = (
        np.diff(matches.searchsorted(offsets)).astype(np.int32) for matches in positions
    )
    columns = [
        pc.binary_join(pa.ListArray.from_arrays(offsets, corrected), ""),
        *counts,
    ]
    return pa.StructArray.from_arrays(
        columns, ["essay", "n_unknown_words", "n_replaced"]
    )
