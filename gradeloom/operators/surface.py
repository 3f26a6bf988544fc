"""Surface features of raw text that need no language resources: word and placeholder counts."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    count_if,
    get,
    inline,
    sort_array,
    struct,
    transform,
)

from gradeloom.functions.placeholders import (
    TAG_COUNTS,
    blank_placeholders,
    blank_separators,
    count_tags,
    numbered_placeholders,
    extract_tag,
    keep_only_tags,
)
from gradeloom.functions.text import word_count

SURFACE_COUNTS = ("nb_words", *TAG_COUNTS)


def with_surface_counts(
    essays: DataFrame, tag_groups: Mapping[str, Sequence[str]] = TAG_COUNTS
) -> DataFrame:
    """Add `nb_words` and a count for each named group of placeholder tags; all are null for a null text."""
    count_cols = {name: count_tags("_tags", tags) for name, tags in tag_groups.items()}
    tagged = essays.withColumn(
        "_tags", keep_only_tags("essay", chain(*tag_groups.values()))
    )
    return tagged.withColumns({"nb_words": word_count("essay"), **count_cols}).drop(
        "_tags"
    )


def blank_markup(essays: DataFrame, whole_number: bool = False) -> DataFrame:
    """Blank out separators and then placeholders in `essay` so that they are not tokenized."""
    without_separators = essays.withColumn("essay", blank_separators("essay"))
    return without_separators.withColumn(
        "essay", blank_placeholders("essay", whole_number)
    )


def count_placeholders(essays: DataFrame) -> DataFrame:
    """Count mentions, essays and entities (distinct placeholder numbers per essay) by topic and tag.

    First occurrences are flagged within each essay's row, which avoids the shuffle for a distinct count.
    """

    def flag_first_occurrence(placeholder: Column, index: Column) -> Column:
        previous = get("found", index - 1)
        return struct(
            extract_tag(placeholder).alias("tag"),
            (~extract_tag(placeholder).eqNullSafe(extract_tag(previous))).alias(
                "new_tag"
            ),
            (~placeholder.eqNullSafe(previous)).alias("new_entity"),
        )

    return (
        essays.select(
            "essay_set", sort_array(numbered_placeholders("essay")).alias("found")
        )
        .select("essay_set", inline(transform("found", flag_first_occurrence)))
        .groupBy("essay_set", "tag")
        .agg(
            count("*").alias("n_mentions"),
            count_if("new_tag").alias("n_essays"),
            count_if("new_entity").alias("n_entities"),
        )
    )
