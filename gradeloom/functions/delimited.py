"""Column expressions for parsing tab-separated lines and validating their fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    when,
)

# Windows-1252 and Latin-1 differ in these bytes only.
_DIFFERING_BYTES = bytes(range(0x80, 0xA0))
# Matches the content of a quoted field. The possessive quantifier prevents a stack overflow on long fields.
_QUOTED_CONTENT = r'(?:[^"]+|"")*+'


def latin1_to_windows_1252(text: Column | str) -> Column:
    """Repair Windows-1252 text that was decoded as Latin-1. Undefined bytes become U+FFFD."""
    return translate(
        text,
        _DIFFERING_BYTES.decode("latin-1"),
        _DIFFERING_BYTES.decode("cp1252", "replace"),
    )


def split_fields(line: Column | str) -> Column:
    """Split a tab-separated line into untrimmed fields, mapping empty fields to null.

    A field that starts with a double quote extends to its closing quote or the end of the line. It may contain
    tabs, and quotes are escaped by doubling. Unlike a CSV reader, this preserves the actual field count.
    """
    pattern = rf'\t((?:"{_QUOTED_CONTENT})?[^\t]*)'
    fields = regexp_extract_all(concat(lit("\t"), line), lit(pattern), 1)
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, f'^"({_QUOTED_CONTENT})"?', "$1"), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_strict_integer(field: Column, data_type: str) -> Column:
    """Cast the field to `int` or `bigint`; return null unless it is strictly a decimal integer in range."""
    return when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast(data_type))


def is_decimal_number(field: Column) -> Column:
    """Check whether the field is a decimal number with an optional sign, fraction and exponent."""
    return field.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
