"""DuckDB expressions for word counting and tokenisation of the `essay` column."""

WHITE_SPACE = r"\t-\r\x85\pZ"

WORD_COUNT = rf"len(regexp_extract_all(essay, '[^{WHITE_SPACE}\x1c-\x1f]+'))::INTEGER"

RAW_TOKENS = f"regexp_extract_all(coalesce(essay, ''), '[^{WHITE_SPACE}]+')"

NORMALIZED_TOKENS = rf"""list_filter(
    list_transform({RAW_TOKENS}, lambda piece: regexp_replace(lower(piece), '\PL', '', 'g')),
    lambda token: token <> '')"""

CHECKED_WORDS = (
    r"list_filter(regexp_extract_all(essay, '@?\pL+'), lambda run: run[1] <> '@')"
)
