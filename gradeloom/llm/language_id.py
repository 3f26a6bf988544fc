"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled windows. Executors then run it on every window of every text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from gradeloom.llm.arrays import (
    ascii_lower,
    blockwise,
    lengths_to_offsets,
    concat_ranges,
    unpack,
)
from gradeloom.llm.byte_cnn import PADDING, WIDEST, ByteNetwork
from gradeloom.operators.distribution import create_local_dataframe

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 128
# Windows overlap just enough for every convolution filter to cover every position once.
STRIDE = WINDOW_BYTES - WIDEST + 1
SAMPLE_WINDOWS = 32_768
WINDOWS_PER_DOCUMENT = 8
MAX_LANGUAGES = 1024
DRAWS = 2**62


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over the sorted labels in `languages`. `network` is None if there was no labelled data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_windows: int = SAMPLE_WINDOWS,
        steps: int = 1000,
        seed: int = 42,
    ) -> "LanguageIdentifier":
        """Train on `text` and `lang`, skipping rows with a null lang or no letters in the text.

        Samples at most `max_windows` windows at random offsets, roughly balanced across languages. Sampling is
        based on a content hash, so duplicates count once and the result is independent of partitioning.
        """
        sample = _sample_windows(
            labelled.filter("lang IS NOT NULL").select("lang", "text"),
            max_windows,
            seed,
        )
        if not len(sample):
            return cls((), None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        data, offsets = unpack(sample["window"].combine_chunks())
        lengths = np.diff(offsets)
        # Augment with a truncated copy of every fourth window so the model generalises to short texts.
        crop_sizes = np.minimum(
            lengths, np.random.default_rng(seed).integers(8, WINDOW_BYTES, len(lengths))
        )[::4]
        windows = np.concatenate(
            [
                _extract_windows(data, offsets[:-1], lengths),
                _extract_windows(data, offsets[:-1:4], crop_sizes),
            ]
        )
        return cls(
            tuple(languages),
            ByteNetwork.fit(
                windows, np.concatenate([labels, labels[::4]]), steps, seed
            ),
        )

    def predict(self, text: Column | str) -> Column:
        """Return a (lang_pred, score) struct: the most likely language and its mean probability over the text.

        Returns `und` and 0 if the text is null or has no letters, or if the model has no languages. Ties resolve
        to the first language in code point order.
        """
        identify_udf = arrow_udf(
            blockwise(self._identify), "lang_pred string, score double"
        )
        text_col = col(text) if isinstance(text, str) else text
        return identify_udf(when(text_col.rlike(LETTER), text_col))

    def label(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` columns, overwriting any existing columns with those names."""
        prediction = self.predict("text")
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def accept(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose text is classified as a known language with a score of at least `min_score`."""
        score = self.predict("text")["score"]
        return docs.filter((score > 0) & (score >= min_score))

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        data, offsets = unpack(texts)
        if self.network and len(data):
            nonempty = np.flatnonzero(np.diff(offsets))
            sizes = np.diff(offsets)[nonempty]
            n_windows = -(-sizes // STRIDE)
            starts = (
                np.repeat(offsets[nonempty], n_windows)
                + concat_ranges(0, n_windows) * STRIDE
            )
            remaining = np.repeat(offsets[nonempty + 1], n_windows) - starts
            weights = np.minimum(remaining, STRIDE)[:, None]
            weighted_probs = (
                self.network.probabilities(_extract_windows(data, starts, remaining))
                * weights
            )
            probs = (
                np.add.reduceat(weighted_probs, lengths_to_offsets(n_windows)[:-1])
                / sizes[:, None]
            )
            labels[nonempty], scores[nonempty] = np.array(self.languages, object)[
                probs.argmax(1)
            ], probs.max(1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an ASCII-lowercased, fixed-width byte window at each start offset, padded beyond its length."""
    padded = np.concatenate([ascii_lower(data), np.zeros(WINDOW_BYTES, np.uint8)])
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts].astype(np.int16)
    short_rows = np.flatnonzero(lengths < WINDOW_BYTES)
    windows[short_rows] = np.where(
        np.arange(WINDOW_BYTES) < lengths[short_rows, None],
        windows[short_rows],
        PADDING,
    )
    return windows


def _sample_windows(labelled: DataFrame, n_windows: int, seed: int) -> pa.Table:
    """Sample documents stratified by language and return a few (lang, window) rows from each."""
    valid_docs = labelled.filter(col("text").rlike(LETTER))
    hashed = valid_docs.withColumn("draw", pmod(xxhash64(lit(seed), "text"), DRAWS))
    stats = (
        hashed.groupBy("lang").agg(count("*"), F.min("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang.")
    # Always include each language's minimum hash, so it is sampled even if all its documents are duplicates.
    doc_quota = n_windows // WINDOWS_PER_DOCUMENT // max(len(stats), 1)
    thresholds = [
        (lang, max(min_hash, DRAWS * doc_quota // max(n, doc_quota)))
        for lang, n, min_hash in stats
    ]
    thresholds = create_local_dataframe(
        labelled.sparkSession, thresholds, "lang string, highest long"
    )
    sampled = hashed.join(broadcast(thresholds), "lang").filter("draw <= highest")

    n_offsets = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))
    starts = (
        pmod(xxhash64("draw", lit(i)), n_offsets).cast("int") + 1
        for i in range(WINDOWS_PER_DOCUMENT)
    )
    slices = array(
        *(
            substring(col("text").cast("binary"), start, WINDOW_BYTES)
            for start in starts
        )
    )
    windows = sampled.select("lang", explode(slices).alias("window")).distinct()
    return windows.orderBy(xxhash64("window"), "lang").limit(n_windows).toArrow()
