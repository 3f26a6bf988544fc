"""Sum and mean pooling of word embeddings from a (word, vector) table into one vector per essay."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    octet_length,
)

from gradeloom.functions.batches import (
    list_offsets,
    matrix_to_vectors,
    vectors_to_matrix,
)
from gradeloom.operators.distribution import (
    broadcast_limit,
    join_lookup,
    once_per_table,
)
from gradeloom.sources.storage import cut_lineage, checkpoint_to_parquet

VECTOR_SIZE = 300
ESSAYS_PER_PRODUCT = 32
# Bytes budgeted per word when only part of the vocabulary is broadcast. Longer words fall back to the join.
WORD_BYTES = 64


def pool_vectors(
    tokenized: DataFrame,
    vectors: DataFrame,
    mean: bool = False,
    key: Sequence[str] = ("essay_id",),
    size: int = VECTOR_SIZE,
    precision: type | None = None,
) -> DataFrame:
    """Replace `tokens` with `n_tokens`, `n_known` and `vectorized`, the sum of the in-vocabulary token vectors.

    With `mean`, the sum is divided by the total token count, including out-of-vocabulary tokens. An essay with
    no known tokens gets a zero vector. Vectors are broadcast up to the size limit, most frequent first, and
    summed per row. Only the remaining rare tokens are joined with the stored table.

    If a lower `precision` represents the vectors losslessly, pass it to fit more of them in the broadcast.
    """
    vector_bytes = np.dtype(precision or np.float64).itemsize * size
    if _fits_broadcast_limit(vectors, vector_bytes):
        pooled = tokenized.withColumn(
            "_head",
            _pool_by_broadcast(_broadcast_vectors(vectors, size, precision), mean),
        )
        n_known = col("_head.n_known")
        total = col("_head.total")
    else:
        tokenized = checkpoint_to_parquet(tokenized)
        frequent_words = cut_lineage(
            _most_frequent_words(vectors, tokenized, vector_bytes)
        )
        common, rare = (
            vectors.join(broadcast(frequent_words), "word", how)
            for how in ("semi", "anti")
        )
        # Join before adding the pooled vectors, which would make the essay rows several times larger.
        joined = tokenized.join(
            _pool_by_join(tokenized, rare, mean, key), list(key), "left"
        )
        pooled = joined.withColumn(
            "_head",
            _pool_by_broadcast(_broadcast_vectors(common, size, precision), mean),
        )
        n_known = expr("_head.n_known + coalesce(_n_known, 0)")
        total = expr(
            "coalesce(zip_with(_total, _head.total, (rest, head) -> head + rest), _head.total)"
        )
    output_cols = {
        "n_tokens": col("_head.n_tokens"),
        "n_known": n_known,
        "vectorized": total,
    }
    return pooled.withColumns(output_cols).drop("tokens", "_head", "_n_known", "_total")


@once_per_table
def _fits_broadcast_limit(vectors: DataFrame, vector_bytes: int) -> bool:
    total_bytes = vectors.selectExpr(
        f"coalesce(sum(48L + octet_length(word) + {vector_bytes}), 0)"
    ).first()[0]
    return total_bytes <= broadcast_limit(vectors.sparkSession)


@once_per_table
def _broadcast_vectors(
    vectors: DataFrame, size: int, precision: type | None
) -> Broadcast:
    @arrow_udf("array<tinyint>")
    def downcast_to_bytes(vector_batch: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            vectors_to_matrix(vector_batch).astype(precision).view(np.int8)
        )

    table = vectors.select(
        "word", downcast_to_bytes("vector").alias("vector") if precision else "vector"
    ).toArrow()
    flat_values = table["vector"].combine_chunks().flatten().to_numpy()
    matrix = flat_values.view(precision or flat_values.dtype).reshape(
        table.num_rows, size
    )
    return vectors.sparkSession.sparkContext.broadcast((table["word"], matrix))


def _most_frequent_words(
    vectors: DataFrame, tokenized: DataFrame, vector_bytes: int
) -> DataFrame:
    max_words = broadcast_limit(vectors.sparkSession) // (vector_bytes + WORD_BYTES)
    word_counts = (
        tokenized.select(explode("tokens").alias("word")).groupBy("word").count()
    )
    known_words = word_counts.join(vectors.select("word"), "word").filter(
        octet_length("word") <= WORD_BYTES
    )
    return known_words.orderBy(desc("count"), "word").limit(max_words).select("word")


def _pool_by_broadcast(vectors_bc: Broadcast, mean: bool) -> Column:
    """Pool each essay's tokens that are in the broadcast vocabulary."""

    @arrow_udf("n_tokens int, n_known int, total array<double>")
    def pool_tokens(token_lists: pa.Array) -> pa.Array:
        (words, matrix), tokens, offsets = (
            vectors_bc.value,
            token_lists.flatten(),
            list_offsets(token_lists),
        )
        word_indices = pc.index_in(tokens, words)
        known_offsets = np.append(0, np.cumsum(word_indices.is_valid()))[
            offsets
        ].astype(np.int32)
        total = _segment_sums(
            matrix, word_indices.drop_null().to_numpy(), known_offsets
        )
        if mean:
            total /= np.maximum(np.diff(offsets), 1)[:, None]
        columns = [np.diff(offsets), np.diff(known_offsets), matrix_to_vectors(total)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "total"])

    return pool_tokens("tokens")


def _segment_sums(
    matrix: np.ndarray, row_indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the indexed matrix rows between consecutive offsets, as one counts @ vectors product per essay block."""
    sums = np.zeros((len(offsets) - 1, matrix.shape[1]))
    for start in range(0, len(sums), ESSAYS_PER_PRODUCT):
        bounds = offsets[start : start + ESSAYS_PER_PRODUCT + 1]
        encoded = pa.array(row_indices[bounds[0] : bounds[-1]]).dictionary_encode()
        n_essays = len(bounds) - 1
        word_ids = encoded.dictionary.to_numpy()
        flat_indices = (
            np.repeat(np.arange(n_essays) * len(word_ids), np.diff(bounds))
            + encoded.indices.to_numpy()
        )
        counts = np.bincount(flat_indices, minlength=n_essays * len(word_ids)).reshape(
            n_essays, len(word_ids)
        )
        sums[start : start + n_essays] = counts.astype(np.float64) @ matrix[word_ids]
    return sums


def _pool_by_join(
    tokenized: DataFrame, vectors: DataFrame, mean: bool, key: Sequence[str]
) -> DataFrame:
    """Pool the remaining tokens with a join. They are rarer than the broadcast words, so there are no hot keys."""
    tokens = tokenized.withColumn("n_tokens", F.size("tokens")).selectExpr(
        *key, "n_tokens", "explode(tokens) AS word"
    )
    known_tokens = join_lookup(tokens, vectors.select("word"), ["word"], key, "semi")
    matched = (
        known_tokens.groupBy(*key, "n_tokens", "word")
        .count()
        .join(vectors.select("word", "vector"), "word")
    )
    weight = col("count") / (col("n_tokens") if mean else 1)
    total = vector_to_array(Summarizer.sum(array_to_vector("vector"), weight))
    # Shuffle first: an essay's few rare words seldom share a task, so partial sums would be larger than the vectors.
    by_essay = matched.repartition(*key).groupBy(*key)
    return by_essay.agg(expr("int(sum(count)) AS _n_known"), total.alias("_total"))
