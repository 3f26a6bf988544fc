"""Cache the subword token ids of words in a hash table with vectorized lookups."""

from array import array
from collections.abc import Callable

import numpy as np

from gradeloom.llm.arrays import GOLDEN_RATIO, concat_ranges

WORDS_PER_CHUNK = 2**14
# Keys are the words themselves, so collisions cannot cause false hits. Words of KEY_BYTES or more are not cached.
KEY_BYTES = 24
KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
IDS_PER_WORD = 4

Tokenize = Callable[[bytes], list[int]]


class WordCache:
    """Per-word cache for a single tokenizer, cleared once it exceeds `capacity`. Words must not contain spaces."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._slot_bits = ((capacity + WORDS_PER_CHUNK) * 3 // 2).bit_length()
        self._clear()

    def encode(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        tokenize: Tokenize,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words `data[start:stop]`, and the token count of each word."""
        text = data.tobytes()
        # The XOR maps only spaces to zero, so no byte of a word can be mistaken for its key's zero padding.
        remapped = np.frombuffer(text + bytes(KEY_BYTES), np.uint8) ^ np.uint8(ord(" "))
        windows = np.ndarray(len(text), f"V{KEY_BYTES}", remapped, strides=(1,))
        token_ids = [np.empty(0, np.uint32)]
        counts = [np.empty(0, np.int64)]
        for chunk_start in range(0, len(starts), WORDS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + WORDS_PER_CHUNK)
            keys = KEY_MASKS.take(stops[chunk] - starts[chunk], 0, mode="clip")
            keys &= windows[starts[chunk]].view(np.uint64).reshape(keys.shape)
            pointers = self._places(
                keys, text, starts[chunk], stops[chunk], tokenize
            ).view(np.int64)
            counts.append(pointers & 0xFFFFFFFF)
            token_ids.append(
                np.frombuffer(self._ids, np.uint32).take(
                    concat_ranges(pointers >> 32, counts[-1])
                )
            )
        return np.concatenate(token_ids), np.concatenate(counts)

    def _clear(self) -> None:
        # Each row holds a key and a pointer into `_ids`: the offset in the high 32 bits, the count in the low 32.
        self._table = np.zeros((2**self._slot_bits, KEY_BYTES // 8 + 1), np.uint64)
        # Index 0 is reserved, so a pointer of 0 can indicate a cache miss.
        self._ids, self._n_words = array("I", [0]), 0

    def _places(
        self,
        keys: np.ndarray,
        text: bytes,
        starts: np.ndarray,
        stops: np.ndarray,
        tokenize: Tokenize,
    ) -> np.ndarray:
        if (
            self._n_words > self._capacity
            or len(self._ids) > self._capacity * IDS_PER_WORD
        ):
            self._clear()
        flat_indices = self._claim_slots(keys) * self._table.shape[1] + keys.shape[1]
        pointers = self._table.take(flat_indices)
        misses = np.flatnonzero(pointers == 0)
        words = [
            text[start:stop]
            for start, stop in zip(starts[misses].tolist(), stops[misses].tolist())
        ]
        new_pointers = {
            word: self._append(tokenize(word)) for word in dict.fromkeys(words)
        }
        pointers[misses] = list(map(new_pointers.get, words))
        cacheable = misses[stops[misses] - starts[misses] < KEY_BYTES]
        self._table.put(flat_indices[cacheable], pointers[cacheable])
        self._n_words += len(new_pointers)
        return pointers

    def _claim_slots(self, keys: np.ndarray) -> np.ndarray:
        """Find or allocate each key's slot by linear probing. If new keys collide on a free slot, the first gets it."""
        hashes = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            hashes = (hashes ^ hashes >> 29 ^ column) * GOLDEN_RATIO
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        pending = np.flatnonzero(self._differ(slots, keys))
        while len(pending):
            candidates = pending[self._table[slots[pending], 0] == 0]
            free_slots, first_indices = np.unique(slots[candidates], return_index=True)
            self._table[free_slots, :-1] = keys.take(candidates[first_indices], 0)
            pending = pending[self._differ(slots[pending], keys.take(pending, 0))]
            slots[pending] = (slots[pending] + 1) % len(self._table)
        return slots

    def _differ(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return np.logical_or.reduce(
            [stored != key for stored, key in zip(self._table.take(slots, 0).T, keys.T)]
        )

    def _append(self, token_ids: list[int]) -> int:
        pointer = len(self._ids) << 32 | len(token_ids)
        self._ids.fromlist(token_ids)
        return pointer
