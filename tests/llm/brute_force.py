"""Naive reference implementations of the corpus operators, for small inputs."""

import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]


def shingles(text: str | None, n: int) -> set[tuple]:
    words = split_lowercase_words(text)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def similar_pairs(
    texts: dict[int, str | None], n: int, threshold: float
) -> set[tuple[int, int]]:
    shingle_sets = {doc_id: shingles(texts[doc_id], n) for doc_id in sorted(texts)}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    min_jaccard = Fraction(str(threshold))
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        >= min_jaccard * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def remove_repeated_substrings(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[int, bytes]]:
    """Return the number of removed spans and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        substrings = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for i, substring in enumerate(substrings):
            if substring in seen:
                duplicate_mask[i : i + window_size] = True
        seen.update(substrings)
        n_spans = int((np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum())
        results[doc_id] = (
            n_spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return results


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(
    text: str | None, eos_token_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def checksum(ids: Iterable[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())
