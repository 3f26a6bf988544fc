"""Compute the ten count features of raw essays, and correct and clean their text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gradeloom.operators.distribution import broadcast_summary
from gradeloom.operators.grammar import apply_rules, locate_rule_hits, with_rule_hits
from gradeloom.operators.spelling import (
    apply_fixes,
    find_corrections,
    locate_misspellings,
    unknown_words,
)
from gradeloom.operators.surface import (
    SURFACE_COUNTS,
    blank_markup,
    with_surface_counts,
)
from gradeloom.sources.storage import cut_lineage

COUNT_FEATURES = (*SURFACE_COUNTS, "nb_orth_error")


def count_errors(
    essays: DataFrame,
    lexicon: DataFrame,
    rules: DataFrame,
    key: Sequence[str] = ("essay_id",),
) -> DataFrame:
    """Replace `essay` with `n_unknown_words`, `n_rule_hits` and their sum, `nb_orth_error`.

    The counts are null for a null essay. The text is dropped before the join, so only counts are shuffled.
    """
    unknown_counts = (
        unknown_words(essays, lexicon, key)
        .groupBy(*key)
        .agg(expr("int(count(*)) AS n_found"))
    )
    return (
        with_rule_hits(essays, rules)
        .drop("essay")
        .join(unknown_counts, list(key), "left")
        .withColumn(
            "n_unknown_words",
            expr("if(n_rule_hits IS NULL, NULL, coalesce(n_found, 0))"),
        )
        .drop("n_found")
        .withColumn("nb_orth_error", expr("n_unknown_words + n_rule_hits"))
    )


def correct_text(
    essays: DataFrame,
    lexicon: DataFrame,
    rules: DataFrame,
    key: Sequence[str] = ("essay_id",),
    max_edit: int = 1,
) -> DataFrame:
    """Correct spelling and then grammar in `essay`, adding `n_unknown_words` and `n_replaced`."""
    return apply_rules(
        apply_fixes(essays, lexicon, find_corrections(essays, lexicon, max_edit), key),
        rules,
    )


def proofread(
    essays: DataFrame,
    lexicon: DataFrame,
    rules: DataFrame,
    key: Sequence[str] = ("essay_id",),
    max_edit: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Return the issues counted by `count_errors` and the essays as corrected by `correct_text`.

    Each issue has the key columns, starts_at (zero-based code point offset in the raw text), issue ('spelling'
    or 'rule_<id>'), found, suggestion and n_edits. Both suggestion and n_edits are null for words with no
    candidate correction; n_edits is also null for rule matches.
    """
    corrections = find_corrections(essays, lexicon, max_edit)
    spelling_issues = locate_misspellings(essays, lexicon, corrections, key).withColumn(
        "issue", lit("spelling")
    )
    grammar_issues = locate_rule_hits(essays, rules, key).withColumn(
        "issue", expr("'rule_' || rule_id")
    )
    issues = spelling_issues.unionByName(grammar_issues, allowMissingColumns=True)
    return (
        issues.select(*key, "starts_at", "issue", "found", "suggestion", "n_edits"),
        apply_rules(apply_fixes(essays, lexicon, corrections, key), rules),
    )


def correct_essays(
    essays: DataFrame,
    lexicon: DataFrame,
    rules: DataFrame,
    key: Sequence[str] = ("essay_id",),
) -> DataFrame:
    """Add `COUNT_FEATURES` computed from the raw text, then correct `essay` and blank out its markup.

    Other columns pass through. `raw_digest` is a hash of the raw text, used by `refresh_corrected` to detect changes.
    """
    with_counts = with_rule_hits(with_surface_counts(_with_digest(essays)), rules)
    return (
        blank_markup(correct_text(with_counts, lexicon, rules, key))
        .withColumn("nb_orth_error", expr("n_unknown_words + n_rule_hits"))
        .drop("n_unknown_words", "n_rule_hits", "n_replaced")
    )


def refresh_corrected(
    previous: DataFrame, essays: DataFrame, lexicon: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute `correct_essays(essays)` incrementally, reusing `previous` results for unchanged texts.

    `recomputed` flags essays that are new or whose raw text changed. Changes are detected by digest, so the
    text of unchanged rows is not shuffled as long as the changed ids are small enough to broadcast.
    """
    current = _with_digest(essays)
    compare_cols = current.drop("essay").columns
    version_counts = (
        current.select(compare_cols)
        .union(previous.select(compare_cols))
        .groupBy(compare_cols)
        .count()
    )
    changed_ids = broadcast_summary(
        version_counts.filter("count = 1").select("essay_id")
    )

    join_keys = ["essay_id", "raw_digest"]
    new_rows = cut_lineage(
        _with_digest(essays.join(changed_ids, "essay_id", "left_semi"))
    )
    old_rows = previous.join(changed_ids, "essay_id", "left_semi").select(
        *join_keys, "essay", *COUNT_FEATURES
    )
    recomputed = correct_essays(
        new_rows.join(old_rows, join_keys, "left_anti"), lexicon, rules
    )
    metadata_updates = new_rows.drop("essay").join(old_rows, join_keys)
    reused = (
        previous.join(changed_ids, "essay_id", "left_anti")
        .select(metadata_updates.columns)
        .union(metadata_updates)
    )
    return recomputed.withColumn("recomputed", lit(True)).unionByName(
        reused.withColumn("recomputed", lit(False))
    )


def _with_digest(essays: DataFrame) -> DataFrame:
    return essays.withColumn(
        "raw_digest", expr("unhex(coalesce(sha2(essay, 256), ''))")
    )
