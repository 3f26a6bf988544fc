"""Smoothed unigram baseline for comparison with a language model's scores.

Tokens are a text's lowercased words plus one end token, identified by 64-bit hashes. Frequent tokens are broadcast
and scored map-side. Only rare tokens are joined, which avoids skew from hot join keys.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, log10, zeroifnull

from gradeloom.llm.arrays import iter_blocks, blockwise, hash_words, sum_by_offsets
from gradeloom.llm.exchange import buffer_arrays
from gradeloom.llm.staging import checkpoint_rows

SMOOTHING = 0.5
END_TOKEN = 0
MOST_BROADCAST = 2**22
HASH_BLOCK_BYTES = 2**18
COUNT_BUFFER_BYTES = 2**25


class WordCounts:
    """Token frequencies in the `text` column of the training documents."""

    def __init__(self, train_df: DataFrame):
        partial_counts_df = train_df.select("text").mapInArrow(
            _count_tokens, "token long, n long"
        )
        self.counts = checkpoint_rows(
            partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
        )
        total, self.n_distinct = self.counts.agg(F.sum("n"), count("*")).first()
        self.n_tokens = total or 0
        # At most `MOST_BROADCAST` tokens can exceed this threshold, which bounds the broadcast size.
        self._is_frequent = col("n") > self.n_tokens // MOST_BROADCAST
        tokens, counts = (
            column.to_numpy()
            for column in self.counts.where(self._is_frequent).toArrow().columns
        )
        # Log-probability gain over an unseen token. The trailing 0 is for tokens missing from the index.
        gains = np.append(np.log10(1 + counts / SMOOTHING), 0)
        self._frequent = train_df.sparkSession.sparkContext.broadcast(
            (pd.Index(tokens), gains)
        )

    def summarise(self, text: str) -> Column:
        """Return the per-text struct used by `score`: totals for the frequent tokens and a list of the others."""
        frequent_lookup = self._frequent

        def summarise_block(texts: pa.Array) -> pa.Array:
            (tokens, offsets), (index, gains) = (
                _hash_tokens(texts),
                frequent_lookup.value,
            )
            positions = index.get_indexer(tokens)
            missing = np.flatnonzero(positions < 0)
            rare_offsets = np.searchsorted(missing, offsets)
            rare_tokens = pa.ListArray.from_arrays(
                rare_offsets.astype(np.int32), tokens[missing]
            )
            fields = [
                np.diff(offsets),
                np.diff(offsets - rare_offsets),
                sum_by_offsets(gains[positions], offsets),
                rare_tokens,
            ]
            return pa.StructArray.from_arrays(
                fields, ["n_tokens", "n_known", "gain", "rare"]
            )

        summary_schema = "n_tokens long, n_known long, gain double, rare array<long>"
        return arrow_udf(blockwise(summarise_block, HASH_BLOCK_BYTES), summary_schema)(
            text
        )

    def score(self, df: DataFrame, summary_col: str, key: str) -> DataFrame:
        """Replace `summary_col` with n_tokens, n_known, train_tokens and base_score.

        `df` must be materialized and unique on `key`.
        A token seen c times adds log10((c + 0.5) / (N + 0.5 (V + 1))), for N training tokens and vocabulary size V.
        """
        summary = col(summary_col)
        rare_tokens_df = df.select(key, explode(summary["rare"]).alias("token"))
        rare_counts_df = rare_tokens_df.join(
            self.counts.where(~self._is_frequent), "token"
        )
        gain = F.sum(log10(1 + col("n") / SMOOTHING))
        rare_totals_df = rare_counts_df.groupBy(key).agg(
            count("*").alias("_n_known"), gain.alias("_gain")
        )
        unseen_log_prob = float(
            np.log10(SMOOTHING / (self.n_tokens + SMOOTHING * (self.n_distinct + 1)))
        )
        return df.join(rare_totals_df, key, "left").select(
            *df.drop(summary_col).columns,
            summary["n_tokens"].alias("n_tokens"),
            (summary["n_known"] + zeroifnull("_n_known")).alias("n_known"),
            lit(self.n_tokens).cast("long").alias("train_tokens"),
            (
                summary["n_tokens"] * unseen_log_prob
                + summary["gain"]
                + zeroifnull("_gain")
            ).alias("base_score"),
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = hash_words(texts)
    return np.insert(
        word_hashes.view(np.int64), offsets[1:], END_TOKEN
    ), offsets + np.arange(len(offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_hashes = (
        _hash_tokens(block["text"])[0]
        for block in iter_blocks(batches, "text", HASH_BLOCK_BYTES)
    )
    for tokens in buffer_arrays(token_hashes, COUNT_BUFFER_BYTES):
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "n"]
        )
