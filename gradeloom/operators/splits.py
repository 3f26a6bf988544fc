"""Reproducible train/test splits. Both methods return column expressions, so applying a split needs no join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

TRAIN_FRACTION = 0.7
SEED = 42
DIGEST_DIGITS = 32
DIGITS_PER_PASS = 3
MAX_SORTED_KEYS = 10_000


def exact_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str = "essay_id",
) -> Column:
    """Label exactly `train_fraction` of the rows 'train' (rounding half to even) and the rest 'test'.

    The training rows are those with the smallest MD5 digests of the seed and key. The key must be unique.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    cutoff = _find_train_cutoff(
        df.select(digest.alias("digest"), key), Fraction(str(train_fraction))
    )
    if cutoff is None:
        return lit("test")
    cutoff_digest, cutoff_key = cutoff
    in_train = (digest < cutoff_digest) | (
        (digest == cutoff_digest) & (col(key) <= cutoff_key)
    )
    return when(in_train, "train").otherwise("test")


def stable_split(
    train_fraction: float = TRAIN_FRACTION, seed: int = SEED, key: str = "essay_id"
) -> Column:
    """Label rows 'train' with probability `train_fraction`. Only seed and key are hashed, so labels never change."""
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 32)
    return when(key_hash < train_fraction * 2**32, "train").otherwise("test")


def _find_train_cutoff(digests: DataFrame, train_fraction: Fraction) -> tuple | None:
    """Find the largest (digest, key) in the training set without sorting the whole table.

    Digests are uniformly distributed, so counting rows by prefix narrows the search 4,096-fold per pass.
    Only those counts and the few remaining keys are collected to the driver.
    """
    rank = None
    for prefix_length in range(DIGITS_PER_PASS, DIGEST_DIGITS, DIGITS_PER_PASS):
        prefix_counts = sorted(
            digests.groupBy(substring("digest", 1, prefix_length)).count().collect()
        )
        if rank is None:
            rank = round(train_fraction * sum(n for _, n in prefix_counts))
        if rank == 0:
            return None
        for prefix, n in prefix_counts:
            if rank <= n:
                digests = digests.filter(col("digest").startswith(prefix))
                break
            rank -= n
        if n <= MAX_SORTED_KEYS:
            break
    return tuple(digests.orderBy(digests.columns).take(rank)[-1])
