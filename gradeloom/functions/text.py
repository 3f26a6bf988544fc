"""Column expressions for word counting and tokenisation.

A letter is a code point in Unicode category L, and whitespace is a code point with the White_Space property.
No Unicode normalisation is applied anywhere.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from gradeloom.functions.batches import list_offsets

WHITE_SPACE = r"\p{IsWhite_Space}"
LETTER_RUN = r"@?\p{L}+"
# Leading and trailing punctuation that `tokenize` splits off a word.
EDGE_PUNCTUATION = ".,;:!?*-()\"'"


def word_count(text: Column | str) -> Column:
    """Count words delimited by whitespace or the separators U+001C to U+001F. Null input returns null."""
    return regexp_count(text, lit(rf"[^{WHITE_SPACE}\x1c-\x1f]+"))


def shrink_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def raw_tokens(text: Column | str) -> Column:
    """Split on whitespace, preserving case, punctuation and placeholders."""
    return _extract_matches(text, f"[^{WHITE_SPACE}]+")


def tokenize(document: Column | str) -> Column:
    """Split `shrink_whitespace` output on spaces; each leading or trailing punctuation mark becomes a token."""
    punctuation = re.escape(EDGE_PUNCTUATION)
    return _extract_matches(document, f"[{punctuation}]|[^ ]*[^ {punctuation}]")


def normal_tokens(text: Column | str) -> Column:
    """Split on whitespace, lowercase, remove non-letters and drop empty tokens."""
    return _extract_matches(
        regexp_replace(lower(text), rf"[^\p{{L}}{WHITE_SPACE}]+", ""), r"\p{L}+"
    )


def letter_runs(text: Column | str) -> Column:
    """Extract maximal runs of letters, including the `@` prefix if present."""
    return _extract_matches(text, LETTER_RUN)


def text_pieces(text: Column | str) -> Column:
    """Split text into `letter_runs` and the segments between them. Concatenating them restores the text."""
    return _extract_matches(text, rf"{LETTER_RUN}|[^@\p{{L}}]+|@")


def matches_with_offsets(matches: Column | str, gaps: Column | str) -> Column:
    """Return a pattern's `matches` as (starts_at, found) structs, given the `gaps` from splitting on it.

    Offsets are zero-based, in code points. They use an Arrow UDF because Spark has no cumulative sum for arrays.
    """

    @arrow_udf("array<int>")
    def find_starts(match_lists: pa.Array, gap_lists: pa.Array) -> pa.Array:
        offsets = list_offsets(match_lists)
        lengths = pc.utf8_length(match_lists.flatten()).to_numpy()
        # Each text has one more gap than matches; drop the trailing gap.
        gap_lengths = np.delete(
            pc.utf8_length(gap_lists.flatten()).to_numpy(),
            list_offsets(gap_lists)[1:] - 1,
        )
        ends = np.append(0, np.cumsum(gap_lengths + lengths))
        starts = ends[1:] - lengths - np.repeat(ends[offsets[:-1]], np.diff(offsets))
        return pa.ListArray.from_arrays(offsets, starts.astype(np.int32))

    return arrays_zip(find_starts(matches, gaps), matches).cast(
        "array<struct<starts_at: int, found: string>>"
    )


def ngrams(tokens: Column | str, names: Sequence[str]) -> Column:
    """Return all n-grams of size `len(names)` as an array of structs with those field names."""
    count = greatest(array_size(tokens) - (len(names) - 1), lit(0))
    return arrays_zip(
        *[
            F.slice(tokens, start, count).alias(name)
            for start, name in enumerate(names, 1)
        ]
    )


def _extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all matches in order of appearance. Null input returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), group)
