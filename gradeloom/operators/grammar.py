"""Grammar checking with a table of (rule_id, match_regex, replacement).

Rules are embedded as an array literal and applied to each text with higher-order functions, so texts are never
joined to the rule table or shuffled. Large rule tables are processed in chunks, with a checkpoint between chunks
to keep query plans small.
"""

import json
import re
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, from_json, inline, lit

from gradeloom.functions.text import matches_with_offsets
from gradeloom.operators.distribution import once_per_table
from gradeloom.sources.storage import cut_lineage

RULES_PER_PASS = 1_000

_RULE_ARRAY = "array<struct<rule_id: bigint, pattern: string, literal: string, replacement: string, needle: string>>"
_HITS = "if(contains(essay, rule.needle), regexp_count(essay, rule.pattern), 0)"
_REWRITTEN = "if(contains(text, rule.needle), regexp_replace(text, rule.pattern, rule.replacement), text)"

_CHARACTER = r"(?:[^\\.^$|?*+()\[\]{}]|\\[^0-9A-Za-z])"
_SIMPLE_PATTERN = re.compile(
    rf"({_CHARACTER})(?:\+|\{{([1-9][0-9]?),\}})?({_CHARACTER}*)\+?"
)


def needle(match_regex: str) -> str:
    """Return a substring that every match contains, for simple patterns like ` i `, ` +,` or `!{2,}`, else ''.

    Used as a prefilter: a substring search rejects most texts much faster than the regular expression would.
    """
    match = _SIMPLE_PATTERN.fullmatch(match_regex)
    if match is None:
        return ""
    first_char, min_repeats, suffix = match.groups()
    return re.sub(r"(?s)\\(.)", r"\1", first_char * int(min_repeats or 1) + suffix)


def with_rule_hits(essays: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `n_rule_hits`, the total matches in `essay` with each rule evaluated independently; null for null text."""
    initialised = essays.withColumn("n_rule_hits", expr("if(essay IS NULL, NULL, 0)"))
    return _fold_rules(initialised, rules, "n_rule_hits", f"(n, rule) -> n + {_HITS}")


def apply_rules(essays: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply each rule to `essay` once, in ascending id order, passing each rule's output to the next."""
    return _fold_rules(essays, rules, "essay", f"(text, rule) -> {_REWRITTEN}")


def hits_by_topic(essays: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the match count and the number and share of matching essays per topic and rule, ignoring null texts."""
    hits_expr = (
        f"inline(transform(_rules, rule -> struct(rule.rule_id, {_HITS} AS hits)))"
    )
    hits = [
        essays.filter("essay IS NOT NULL")
        .withColumn("_rules", chunk)
        .selectExpr("essay_set", hits_expr)
        for chunk in _chunk_rules(rules)
    ]
    by_rule = reduce(DataFrame.union, hits).groupBy("essay_set", "rule_id")
    return by_rule.agg(
        expr("sum(hits) AS n_hits"),
        expr("count_if(hits > 0) AS n_essays"),
        expr("count_if(hits > 0) / count(*) AS essay_share"),
    )


def locate_rule_hits(
    essays: DataFrame, rules: DataFrame, key: Sequence[str] = ("essay_id",)
) -> DataFrame:
    """Return (key, rule_id, suggestion, starts_at, found) for each match in `essay`, evaluating rules independently."""
    rule_expr = "explode(filter(_rules, rule -> contains(essay, rule.needle) AND essay RLIKE rule.pattern)) AS rule"
    hits = [
        essays.withColumn("_rules", chunk).selectExpr(*key, "essay", rule_expr)
        for chunk in _chunk_rules(rules)
    ]
    segments = reduce(DataFrame.union, hits).selectExpr(
        *key,
        "rule",
        "regexp_extract_all(essay, rule.pattern, 0) AS matches",
        "split(essay, rule.pattern) AS gaps",
    )
    match_offsets = inline(matches_with_offsets("matches", "gaps"))
    return segments.select(
        *key, "rule.rule_id", col("rule.literal").alias("suggestion"), match_offsets
    )


def _fold_rules(
    df: DataFrame, rules: DataFrame, column: str, merge_expr: str
) -> DataFrame:
    for index, chunk in enumerate(_chunk_rules(rules)):
        df = (cut_lineage(df) if index else df).withColumn("_rules", chunk)
        df = df.withColumn(
            column, expr(f"aggregate(_rules, {column}, {merge_expr})")
        ).drop("_rules")
    return df


def _chunk_rules(rules: DataFrame) -> Iterator[Column]:
    """Yield arrays of at most `RULES_PER_PASS` rules in ascending id order. Always yields at least one array."""
    while True:
        fetched = _first_rules(rules, RULES_PER_PASS + 1)
        chunk = [_prepare_rule(rule) for rule in fetched[:RULES_PER_PASS]]
        yield from_json(lit(json.dumps(chunk)), _RULE_ARRAY)
        if len(fetched) <= RULES_PER_PASS:
            return
        rules = rules.filter(col("rule_id") >= fetched[-1].rule_id)


@once_per_table
def _first_rules(rules: DataFrame, count: int) -> list[Row]:
    return rules.orderBy("rule_id").take(count)


def _prepare_rule(rule: Row) -> dict:
    # (?d) makes line feed the only line terminator, as in most other regex dialects. Replacements are literal text.
    return {
        "rule_id": rule.rule_id,
        "pattern": f"(?d){rule.match_regex}",
        "literal": rule.replacement,
        "replacement": re.sub(r"[\\$]", r"\\\g<0>", rule.replacement),
        "needle": needle(rule.match_regex),
    }
