"""Lemmatization and stop word removal, using dictionary lookups that preserve token order."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    expr,
    lit,
    posexplode_outer,
)

from gradeloom.functions.batches import list_offsets
from gradeloom.functions.text import normal_tokens
from gradeloom.operators.distribution import fits_broadcast, join_lookup, once_per_table
from gradeloom.sources.storage import cut_lineage


class Dictionary(NamedTuple):
    """A (token, replacement) lookup table and its broadcast variable, if it is small enough to broadcast."""

    entries: DataFrame
    shared: Broadcast | None


@once_per_table
def as_dictionary(table: DataFrame, token: str, replacement: str) -> Dictionary:
    """Build a dictionary from a stored table, using the SQL expressions `token` and `replacement`."""
    entries = table.selectExpr(f"{token} AS token", f"{replacement} AS replacement")
    if fits_broadcast(entries):
        return Dictionary(
            entries, table.sparkSession.sparkContext.broadcast(entries.toArrow())
        )
    return Dictionary(entries, None)


def with_lemmas(
    essays: DataFrame, lemmas: DataFrame, key: Sequence[str] = ("essay_id",)
) -> DataFrame:
    """Tokenize `essay` into `normalized`, and add `tokens` with each known form replaced by its lemma."""
    normalized = essays.withColumn("normalized", normal_tokens("essay"))
    return rewrite_tokens(normalized, [as_dictionary(lemmas, "form", "lemma")], key)


def with_content_words(
    essays: DataFrame,
    lemmas: DataFrame,
    stop_words: DataFrame,
    key: Sequence[str] = ("essay_id",),
) -> DataFrame:
    """Add `tokens`: the lemmas of `essay` with stop words removed, preserving order and duplicates."""
    normalized = essays.withColumn("normalized", normal_tokens("essay"))
    dictionaries = [
        as_dictionary(lemmas, "form", "lemma"),
        as_dictionary(stop_words, "lower(word)", "string(NULL)"),
    ]
    return rewrite_tokens(normalized, dictionaries, key).drop("normalized")


def rewrite_tokens(
    df: DataFrame, dictionaries: Sequence[Dictionary], key: Sequence[str]
) -> DataFrame:
    """Add `tokens` by applying each dictionary once, in order, to the `normalized` array.

    A null replacement drops the token, and unmatched tokens are unchanged. If every dictionary can be
    broadcast, the lookup needs no shuffle; otherwise the tokens are exploded, joined and regrouped by `key`.
    """
    if all(dictionary.shared for dictionary in dictionaries):
        return df.withColumn("tokens", _broadcast_lookup(dictionaries))

    tokens = df.select(*key, posexplode_outer("normalized").alias("place", "token"))
    for dictionary in dictionaries:
        entries = cut_lineage(dictionary.entries.distinct()).withColumn(
            "listed", lit(True)
        )
        joined = join_lookup(tokens, entries, ["token"], key, "left")
        tokens = joined.selectExpr(
            *key, "place", "if(listed, replacement, token) AS token"
        ).dropna()
    ordered_tokens = expr(
        "sort_array(collect_list(struct(place, token))).token AS tokens"
    )
    regrouped = tokens.groupBy(*key).agg(ordered_tokens)
    return df.join(regrouped, list(key), "left").withColumn(
        "tokens", coalesce("tokens", array())
    )


def _broadcast_lookup(dictionaries: Sequence[Dictionary]) -> Column:
    """Replace tokens with a vectorized hash lookup. Spark's map type would scan the dictionary for every token.

    Only a batch's distinct words and their entries are hashed. A hash table of a whole dictionary would take
    several times its size in every worker.
    """
    broadcasts = [dictionary.shared for dictionary in dictionaries]

    @arrow_udf("array<string>")
    def replace_tokens(token_lists: pa.Array) -> pa.Array:
        encoded = token_lists.flatten().dictionary_encode(null_encoding="encode")
        words = encoded.dictionary
        for entries in (broadcast.value for broadcast in broadcasts):
            matches = entries.filter(pc.is_in(entries["token"], words))
            indices = pc.index_in(words, matches["token"].combine_chunks())
            words = pc.if_else(
                indices.is_valid(),
                matches["replacement"].combine_chunks().take(indices),
                words,
            )
        tokens = words.take(encoded.indices)
        valid_cumsum = np.concatenate(
            [[0], np.cumsum(tokens.is_valid().to_numpy(zero_copy_only=False))]
        )
        offsets = valid_cumsum[list_offsets(token_lists)].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, tokens.drop_null())

    return replace_tokens("normalized")
