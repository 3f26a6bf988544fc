"""Subword tokenization from a `tokenizers` file, with per-word caching when it gives identical results."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradeloom.llm.arrays import lengths_to_offsets, unpack, word_bounds
from gradeloom.llm.word_cache import WordCache

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 1_200_000

# Config of a tokenizer that ignores case and whitespace, and never merges letters with punctuation.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
MAX_SPECIAL_TOKEN_LENGTH = 32
SPECIAL_TOKEN = re.compile(rf"<\|[a-z]{{1,{MAX_SPECIAL_TOKEN_LENGTH}}}\|>")
# Words made up of only these letters are unchanged by that tokenizer's normalization and splitting.
PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`, as 32-bit integers."""

    def __init__(self, definition: str, wordwise: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._wordwise = wordwise
        if wordwise:
            self._cache = WordCache(CACHED_WORDS)
            pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
            self._as_model_reads = str.maketrans(
                {letter: pre_tokenize(letter)[0][0] for letter in PLAIN_LETTERS}
            )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and per-text offsets. Nulls count as empty."""
        if self._wordwise:
            data, text_offsets = unpack(texts)
            normalized, split_points = _normalize_words(data)
            starts, stops = word_bounds(
                data, np.concatenate([split_points, text_offsets])
            )
            token_ids, counts = self._cache.encode(
                normalized, starts, stops, self._tokenize_word
            )
            offsets = lengths_to_offsets(counts)[np.searchsorted(starts, text_offsets)]
        else:
            encoded = [
                self._tokenize(text)
                for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
            ]
            token_ids = np.fromiter(chain(*encoded), np.uint32)
            offsets = lengths_to_offsets(list(map(len, encoded)))
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenize(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _tokenize_word(self, word_bytes: bytes) -> list[int]:
        word = word_bytes.decode("utf-8", "replace")
        if not (word_bytes.isalpha() and word_bytes.islower()):
            if word.strip(PLAIN_LETTERS):
                return self._tokenize(word_bytes)
            word = word.translate(self._as_model_reads)
        return [token.id for token in self._model.tokenize(word)]


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> tuple[Callable[[], Encoder], int]:
    """Broadcast a tokenizer file (default: `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`), so executors need no local copy.

    Returns an encoder getter for tasks to call, and the vocabulary size. Each Python worker builds its `Encoder` once
    and stores it on the broadcast value, so the word cache is reused across tasks and released with the broadcast.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        definition = file.read()
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": definition, "wordwise": is_wordwise(definition)}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], state["wordwise"])
        return state["encoder"]

    return get_encoder, Tokenizer.from_str(definition).get_vocab_size()


def is_wordwise(definition: str) -> bool:
    """Return whether tokenizing word by word is guaranteed to match tokenizing the whole text."""
    config = json.loads(definition)
    return (
        (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORDWISE_SPLITTERS
        and all(
            SPECIAL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
        and not any(token["single_word"] for token in config["added_tokens"])
    )


def _normalize_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and split points, so "Word", "WORD!" and "word," share a cache entry.

    Neither step changes the output of a wordwise tokenizer.
    """
    # Bytes >= 0xCC may start a combining mark, which can compose with a lowercase letter but not its uppercase form.
    next_bytes = np.concatenate([data[1:], np.zeros(1, np.uint8)])[: len(data)]
    uppercase = np.flatnonzero((data - np.uint8(ord("A")) < 26) & (next_bytes < 0xCC))
    # Special tokens are matched before lowercasing, so preserve uppercase letters shortly before a closing "|>".
    delimiters = np.append(
        np.flatnonzero((data == ord("|")) & (next_bytes == ord(">"))),
        np.iinfo(np.int64).max,
    )
    normalized = data.copy()
    normalized[
        uppercase[
            delimiters[np.searchsorted(delimiters, uppercase)] - uppercase
            > MAX_SPECIAL_TOKEN_LENGTH
        ]
    ] += 32

    # The two-byte characters U+00C0 to U+00FF are letters, except U+00D7 and U+00F7. Those up to U+00DE are uppercase.
    accented = (
        np.flatnonzero(
            (data == 0xC3)
            & (next_bytes >> 6 == 2)
            & (next_bytes | np.uint8(32) != 0xB7)
        )
        + 1
    )
    normalized[accented[(data[accented] <= 0x9E) & (next_bytes[accented] < 0xCC)]] += 32

    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_letter[accented] = True
    return (
        normalized,
        np.flatnonzero(is_letter & (next_bytes >= ord("!")) & (next_bytes <= ord("?")))
        + 1,
    )
