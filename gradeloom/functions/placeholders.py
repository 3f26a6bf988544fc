"""Expressions for anonymisation placeholders such as `@CAPS1`, which mask names, places and numbers in essays."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rlike,
    when,
)

# Placeholder tags, in replacement order.
TAGS = (
    "ORGANIZATION",
    "CAPS",
    "PERSON",
    "LOCATION",
    "MONEY",
    "TIME",
    "DATE",
    "PERCENT",
    "MONTH",
    "NUM",
    "DR",
    "CITY",
    "STATE",
)
# Maps each placeholder count feature to the tags it counts.
TAG_COUNTS = {
    "nb_organization": ("ORGANIZATION",),
    "nb_caps": ("CAPS",),
    "nb_person": ("PERSON", "DR"),
    "nb_location": ("LOCATION", "CITY", "STATE"),
    "nb_money": ("MONEY",),
    "nb_time": ("TIME",),
    "nb_date": ("DATE", "MONTH"),
    "nb_percent": ("PERCENT", "NUM"),
}
# Characters that would otherwise join two words into one token.
SEPARATORS = "\\/()[]{}"

ANY_TAG = f"@(?:{'|'.join(TAGS)})"


def keep_only_tags(text: Column | str, tags: Iterable[str] = TAGS) -> Column:
    """Extract and concatenate `tags`, each with its `@`, so all `count_tags` calls share one scan of the text."""
    # Match the longest tags first so that a tag isn't truncated to another tag that is its prefix.
    alternation = "|".join(map(re.escape, sorted(tags, key=len, reverse=True)))
    return array_join(regexp_extract_all(text, lit(f"@(?:{alternation})"), 0), "")


def count_tags(text: Column | str, tags: Sequence[str]) -> Column:
    """Count occurrences of `@` followed by one of `tags`. No number is required, so `@DRAMA` counts as DR."""
    return reduce(add, (regexp_count(text, lit(re.escape(f"@{tag}"))) for tag in tags))


def numbered_placeholders(text: Column | str) -> Column:
    """Extract well-formed placeholders (a tag and its full numeric suffix) in order of appearance."""
    return regexp_extract_all(text, lit(f"{ANY_TAG}[0-9]+"), 0)


def extract_tag(placeholder: Column | str) -> Column:
    """Extract a placeholder's tag, e.g. `CAPS` from `@CAPS12`."""
    return btrim(placeholder, lit("@0123456789"))


def blank_separators(text: Column | str) -> Column:
    """Replace each slash, backslash and bracket with a space."""
    return regexp_replace(text, f"[{re.escape(SEPARATORS)}]", " ")


def blank_placeholders(text: Column | str, whole_number: bool = False) -> Column:
    """Replace each tag and the next character with a space, unless that character is a line feed.

    `@CAPS12` therefore leaves its `2`. With `whole_number`, replace the tag and its full numeric suffix instead.
    """
    if whole_number:
        return regexp_replace(text, f"{ANY_TAG}[0-9]+", " ")
    # Replacement order only matters when one match consumes the @ of the next tag, so only those texts are
    # scanned once per tag.
    multi_pass = reduce(
        lambda acc, tag: regexp_replace(acc, rf"@{tag}[^\n]", " "), TAGS, text
    )
    single_pass = regexp_replace(text, rf"{ANY_TAG}[^\n]", " ")
    return when(rlike(text, lit(f"{ANY_TAG}@")), multi_pass).otherwise(single_pass)
