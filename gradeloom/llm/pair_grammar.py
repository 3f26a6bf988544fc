"""Re-Pair compression (Larsson and Moffat 2000) of one shard's token ids."""

from typing import NamedTuple

import numpy as np

from gradeloom.llm.arrays import lengths_to_offsets, run_bounds, run_starts, mix64

# Storing a rule takes three integers, so replacing a less frequent pair saves no space.
MIN_PAIR_COUNT = 4
# Each pass replaces all pairs whose count is at least this fraction of the highest pair count.
MIN_SHARE_OF_TOP_COUNT = 1 / 16
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.02


class Grammar(NamedTuple):
    """A compressed sequence and its production rules.

    Symbols below `n_terminals` are token ids. Symbol `n_terminals + r` represents the pair `rules[r]` and expands to
    `lengths[r]` ids.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in `[start, stop)`, expanding only the rules that overlap the range."""
        sizes = np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(sizes[self.sequence])
        start = max(start, 0)
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        ids = np.empty(max(stop - start, 0), np.uint32)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
            is_terminal = symbols < self.n_terminals
            to_emit = np.flatnonzero(in_range & is_terminal)
            to_expand = np.flatnonzero(in_range & ~is_terminal)
            ids[positions[to_emit]] = symbols[to_emit]
            (left, right), positions = (
                self.rules.take(symbols[to_expand] - self.n_terminals, 0).T,
                positions[to_expand],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + sizes[left]])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent adjacent pairs with new symbols."""
    sequence = ids.astype(np.int64)
    n_terminals = int(ids.max(initial=0)) + 1
    rules = [np.empty((0, 2), np.int64)]
    sizes = np.ones(n_terminals, np.int64)
    min_count = len(sequence)
    while len(sequence) > MIN_PAIR_COUNT:
        positions, counts = _group_pairs(sequence, len(sizes))
        min_count = max(
            MIN_PAIR_COUNT,
            min(min_count // 2, int(counts.max() * MIN_SHARE_OF_TOP_COUNT)),
        )
        positions, counts = _select_non_overlapping_pairs(positions, counts, min_count)
        first_positions = positions[lengths_to_offsets(counts)[:-1]]
        rules.append(
            np.column_stack([sequence[first_positions], sequence[first_positions + 1]])
        )
        sequence[positions] = np.repeat(np.arange(len(counts)) + len(sizes), counts)
        sequence = np.delete(sequence, positions + 1)
        sizes = np.concatenate([sizes, sizes[rules[-1]].sum(1)])
        if min_count == MIN_PAIR_COUNT and len(positions) < MIN_GAIN * len(sequence):
            break
    return Grammar(n_terminals, np.concatenate(rules), sizes[n_terminals:], sequence)


def _group_pairs(sequence: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all adjacent pairs, sorted by pair then position, and each distinct pair's count."""
    pairs = sequence[:-1] * n_symbols + sequence[1:]
    position_bits = len(sequence).bit_length()
    if (n_symbols**2).bit_length() + position_bits < 64:
        packed_keys = np.sort(pairs << position_bits | np.arange(len(pairs)))
        positions = packed_keys & (2**position_bits - 1)
        pairs = packed_keys >> position_bits
    else:
        positions = np.argsort(pairs, kind="stable")
        pairs = pairs[positions]
    return positions, run_bounds(run_starts(pairs))[1]


def _select_non_overlapping_pairs(
    positions: np.ndarray, counts: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select non-overlapping occurrences of frequent pairs.

    The more frequent pair takes priority in an overlap. In a run of identical symbols, alternate positions are used.
    """
    priority_by_position = np.zeros(len(positions) + 2, np.int32)
    is_frequent = counts >= min_count
    positions = positions[np.repeat(is_frequent, counts)]
    counts = counts[is_frequent]
    pair_priority = np.empty(len(counts), np.int32)
    # Break ties by hash. With natural ordering, a long repeated phrase would have only one pair replaced per pass.
    priority_order = np.argsort(
        counts.astype(np.uint64) << 32 | mix64(np.arange(len(counts))) >> 32
    )
    pair_priority[priority_order] = np.arange(1, len(counts) + 1) * 2
    priority_by_position[positions + 1] = priority = np.repeat(
        pair_priority, counts
    ) + (~positions & 1)
    selected = np.flatnonzero(
        (priority > priority_by_position[positions])
        & (priority > priority_by_position[positions + 2])
    )
    counts = np.diff(np.searchsorted(selected, lengths_to_offsets(counts)))
    meets_threshold = counts >= max(MIN_PAIR_COUNT, min_count // 2)
    return (
        positions[selected[np.repeat(meets_threshold, counts)]],
        counts[meets_threshold],
    )
