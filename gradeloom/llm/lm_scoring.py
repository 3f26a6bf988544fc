"""Document scoring with a self-attention language model trained on the corpus itself.

Training runs for one epoch, split into a few phases. In each phase, documents are hash-partitioned into shards by
id, each shard trains a replica from the same initial weights, and the replicas are averaged. The result is
independent of the number of partitions and executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gradeloom.llm.arrays import iter_blocks, blockwise, pack, sum_by_offsets, unpack
from gradeloom.llm.attention import AttentionModel
from gradeloom.llm.staging import checkpoint_rows, materialize_table
from gradeloom.llm.subwords import broadcast_encoder
from gradeloom.llm.word_counts import WordCounts
from gradeloom.operators.partials import (
    Partial,
    add_arrays,
    map_to_partials,
    merge_partials,
)

N_PHASES = 4
SHARD_TOKENS = 2**21
LEARNING_RATE = 0.03
# Ids below this relative frequency occur at most once or twice per shard, too rarely to be learned individually.
MIN_SHARE = 1e-6


@dataclass(frozen=True)
class LanguageModel:
    """An `AttentionModel`, its weights, and the mapping from subword ids to model symbols.

    Rare and unseen ids all map to the last symbol and split its probability in proportion to their smoothed counts.
    `log2_shares` holds the log2 of each id's fraction of its symbol's probability.
    """

    model: AttentionModel
    symbol_of: np.ndarray
    log2_shares: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, id_counts: np.ndarray, seed: int) -> "LanguageModel":
        smoothed = id_counts + 1 / len(id_counts)
        n_common = np.count_nonzero(id_counts > MIN_SHARE * id_counts.sum())
        id_to_symbol = np.minimum(
            np.argsort(np.argsort(-id_counts, kind="stable")), n_common
        ).astype(np.int32)
        model = AttentionModel(np.bincount(id_to_symbol, smoothed))
        return cls(
            model,
            id_to_symbol,
            np.log2(smoothed / model.frequencies[id_to_symbol]),
            model.initial(seed),
        )

    @classmethod
    def fit(
        cls,
        encoded: DataFrame,
        vocab_size: int,
        shard_tokens: int = SHARD_TOKENS,
        seed: int = 42,
    ) -> "LanguageModel":
        """Train on a materialised DataFrame with doc_id, ids and `phase`, an integer in `[0, N_PHASES)`."""
        counts = _count_ids(encoded, vocab_size)
        model = cls.untrained(counts.sum(0), seed)
        for phase in np.flatnonzero(counts.any(1)).tolist():
            n_shards = math.ceil(counts[phase].sum() / shard_tokens)
            lr_range = tuple(
                LEARNING_RATE * (1 - boundary / N_PHASES)
                for boundary in (phase, phase + 1)
            )
            model = model._trained_on(
                encoded.filter(col("phase") == phase), n_shards, lr_range, seed + phase
            )
        return model

    def log10_probability(self, spark: SparkSession, ids_col: str) -> Column:
        """Return the log10 probability of each row's token ids, including the end-of-sequence (EOS) token."""
        broadcast_state = spark.sparkContext.broadcast(self._parts())

        def score_block(column: pa.Array) -> pa.Array:
            frequencies, id_to_symbol, log2_shares, weights = broadcast_state.value
            ids, offsets = unpack(column, _id_type(len(id_to_symbol)))
            log2_probs = AttentionModel(frequencies).log2_probabilities(
                weights, id_to_symbol.take(ids), offsets
            )
            return pa.array(
                (log2_probs + sum_by_offsets(log2_shares.take(ids), offsets))
                / math.log2(10)
            )

        return arrow_udf(blockwise(score_block), "double")(ids_col)

    def _parts(self) -> tuple[np.ndarray, ...]:
        return self.model.frequencies, self.symbol_of, self.log2_shares, self.weights

    def _trained_on(
        self,
        encoded: DataFrame,
        n_shards: int,
        lr_range: tuple[float, float],
        seed: int,
    ) -> "LanguageModel":
        broadcast_state = encoded.sparkSession.sparkContext.broadcast(self._parts())

        def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Partial]:
            frequencies, id_to_symbol, _, weights = broadcast_state.value
            if id_arrays := [batch["ids"] for batch in batches]:
                model = AttentionModel(frequencies)
                ids, offsets = unpack(
                    pa.concat_arrays(id_arrays), _id_type(len(id_to_symbol))
                )
                replica = model.train(
                    weights,
                    model.windows(id_to_symbol.take(ids), offsets)[0],
                    lr_range,
                    seed,
                )
                yield (), len(ids), (replica.astype(np.float64) * len(ids)).tobytes()

        shard_id = pmod(xxhash64("doc_id", lit(seed)), lit(n_shards)).cast("int")
        shards = (
            encoded.select("doc_id", "ids")
            .repartitionById(n_shards, shard_id)
            .sortWithinPartitions("doc_id", "ids")
        )
        replicas = map_to_partials(shards, StructType(), train_shard)
        n_tokens, weighted_sum = checkpoint_rows(
            merge_partials(replicas, add_arrays(np.float64), n_shards)
        ).first()
        broadcast_state.destroy()
        return replace(
            self, weights=(np.frombuffer(weighted_sum) / n_tokens).astype(np.float32)
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score the full text of every document.

    Returns one row per input row, including duplicates: doc_id, held_out, the baseline's n_tokens, n_known,
    train_tokens and base_score (see `WordCounts`), and `score`, the model's log10 probability of the text's
    `n_subwords` tokens. Null text is treated as empty and scored on the EOS token alone. With no training data, all
    subwords are equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", held_out.eqNullSafe(True).alias("held_out"))
    baseline = WordCounts(texts.filter("NOT held_out"))
    # Use the first id past the tokeniser's vocabulary as the EOS token.
    get_encoder, eos_id = broadcast_encoder(spark, tokenizer_path)
    id_dtype = _id_type(eos_id + 1)

    def encode_block(column: pa.Array) -> pa.Array:
        ids, offsets = get_encoder().encode(column, eos_id)
        return pack(ids.astype(id_dtype), offsets)

    derived_columns = {
        "row": monotonically_increasing_id(),
        "phase": when(col("held_out"), -1).otherwise(
            pmod(F.hash("doc_id"), lit(N_PHASES))
        ),
        "words": baseline.summarise("text"),
        "ids": arrow_udf(blockwise(encode_block), "binary")("text"),
    }
    encoded = materialize_table(
        texts.withColumns(derived_columns).drop("text"), "phase"
    )
    model = LanguageModel.fit(encoded.filter("phase >= 0"), eos_id + 1, shard_tokens)

    n_subwords = (length("ids") / id_dtype.itemsize).cast("long")
    scored = encoded.withColumns(
        {"score": model.log10_probability(spark, "ids"), "n_subwords": n_subwords}
    )
    return baseline.score(scored.drop("ids"), "words", "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def _id_type(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size - 1)


def _count_ids(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    """Return token id counts per phase as an array of shape `(N_PHASES, vocab_size)`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_PHASES * vocab_size, np.int64)
        for block in iter_blocks(batches, "ids"):
            ids, offsets = unpack(block["ids"], _id_type(vocab_size))
            flat_indices = (
                np.repeat(block["phase"].to_numpy() * vocab_size, np.diff(offsets))
                + ids
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = encoded.select("phase", "ids").mapInArrow(
        count_partition, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), N_PHASES * vocab_size
    ).reshape(N_PHASES, vocab_size)
