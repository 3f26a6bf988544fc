"""Find duplicate byte windows with a depth-limited radix sort of suffixes.

Only the first `depth` bytes of a suffix, its window, are compared. The most significant digit of the sort key is
the window's anchor: the minimum hash of its short substrings (a minimizer, Roberts et al. 2004). Equal windows have
equal anchors, and anchors are evenly distributed in any language. Adjacent suffixes usually share an anchor, so they
are shuffled together as one segment instead of as `depth` bytes each. The remaining digits are the window's bytes,
so hash collisions cannot cause false matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gradeloom.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    concat_ranges,
    run_bounds,
    run_starts,
    slice_by_weight,
)
from gradeloom.llm.exchange import to_records

POSITION_BITS = 16
POSITION_MASK = np.uint64(2**POSITION_BITS - 1)
SORT_CHUNK_SIZE = 2**16
# Sentinel `anchor` values: a single window keyed by all its bytes, and a run of windows known to be duplicates.
WHOLE_WINDOW, KNOWN_REPEAT = 254, 255
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<u4"), ("length", "<u4")])


@dataclass(frozen=True)
class SuffixSorter:
    depth: int

    def __post_init__(self):
        if not 8 <= self.depth <= 400:
            raise ValueError("The window must be between 8 and 400 bytes long.")

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.depth * 2 // 5)

    @property
    def reach(self) -> int:
        """Number of candidate anchors per window, which is also the maximum number of suffixes per segment."""
        return self.depth - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        return self.depth + self.reach - 1

    @property
    def dtype(self) -> np.dtype:
        """Segment layout: `n` consecutive suffixes of a document from `start`, their anchor offset and their bytes."""
        fields = {
            "doc_id": "<i8",
            "start": "<u4",
            "n": "u1",
            "anchor": "u1",
            "text": f"V{self.width}",
        }
        return np.dtype(list(fields.items()))

    def segments(
        self,
        doc_ids: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        wave: int = 0,
        n_waves: int = 1,
    ) -> Iterator[np.ndarray]:
        """Yield segments for a text block's suffixes of at least `depth` bytes with `anchor % n_waves == wave`."""
        step = 2**POSITION_BITS - self.depth
        for base in range(0, len(data) - self.depth + 1, step):
            chunk = data[base : base + step + self.depth - 1]
            anchors = self._anchors(chunk)
            is_start = run_starts(anchors >> POSITION_BITS)
            is_start[
                offsets[slice(*np.searchsorted(offsets, [base, base + len(anchors)]))]
                - base
            ] = True
            starts, counts = run_bounds(is_start)
            in_wave = (anchors[starts] >> POSITION_BITS) % n_waves == wave
            starts, counts = self._cap(starts[in_wave], counts[in_wave])
            doc_indices = np.searchsorted(offsets, base + starts, "right") - 1
            counts = np.minimum(
                counts, offsets[doc_indices + 1] - self.depth + 1 - base - starts
            )
            doc_indices = doc_indices[counts > 0]
            starts = starts[counts > 0]
            counts = counts[counts > 0]
            anchor_offsets = (anchors[starts] & POSITION_MASK).astype(np.int64) - starts
            text = self._cut(chunk, starts, counts)
            yield to_records(
                self.dtype,
                doc_ids[doc_indices],
                base + starts - offsets[doc_indices],
                counts,
                anchor_offsets,
                text,
            )

    def keys(self, segments: np.ndarray) -> np.ndarray:
        """Return each segment's shuffle key: the most significant radix digit of its suffixes."""
        data = sliding_uint64(segments.view(np.uint8))
        positions = self._text_places(segments)
        anchor_offsets = segments["anchor"]
        anchor_starts = positions + np.where(
            anchor_offsets < WHOLE_WINDOW, anchor_offsets, 0
        )
        keys = (
            _hash_bytes(lambda offset: data[anchor_starts + offset], self.anchor_bytes)
            >> POSITION_BITS
        )
        is_whole_window = anchor_offsets == WHOLE_WINDOW
        is_known_repeat = anchor_offsets == KNOWN_REPEAT
        keys[is_whole_window] = _hash_bytes(
            lambda offset: data[positions[is_whole_window] + offset], self.depth
        )
        keys[is_known_repeat] = segments["doc_id"][is_known_repeat]
        return keys

    def repeats(self, segments: np.ndarray) -> Iterator[np.ndarray]:
        """Yield `SPAN_DTYPE` records for windows that also occur in an earlier document among these segments."""
        is_known_repeat = segments["anchor"] == KNOWN_REPEAT
        known_repeats = segments[is_known_repeat]
        yield to_records(
            SPAN_DTYPE,
            known_repeats["doc_id"],
            known_repeats["start"],
            known_repeats["n"].astype(np.int64) + self.depth - 1,
        )
        for chunk, rows, offsets, is_duplicate in self._judge(
            segments, np.flatnonzero(~is_known_repeat), prune=True
        ):
            doc_ids, starts, counts = self._runs(
                chunk, rows[is_duplicate], offsets[is_duplicate]
            )
            yield to_records(SPAN_DTYPE, doc_ids, starts, counts + self.depth - 1)

    def split_hot(self, segments: np.ndarray) -> Iterator[np.ndarray]:
        """Mark duplicates among segments with hot anchors, and rekey each remaining window by all its bytes."""
        for chunk, rows, offsets, is_duplicate in self._judge(
            segments, np.arange(len(segments)), prune=False
        ):
            yield to_records(
                self.dtype,
                *self._runs(chunk, rows[is_duplicate], offsets[is_duplicate]),
                KNOWN_REPEAT,
                b"",
            )
            rows = rows[~is_duplicate]
            offsets = offsets[~is_duplicate]
            text = self._cut(
                chunk.view(np.uint8),
                self._text_places(chunk)[rows] + offsets,
                np.ones_like(rows),
            )
            yield to_records(
                self.dtype,
                chunk["doc_id"][rows],
                chunk["start"][rows] + offsets,
                1,
                WHOLE_WINDOW,
                text,
            )

    def _judge(
        self, segments: np.ndarray, indices: np.ndarray, prune: bool
    ) -> Iterator[tuple]:
        """Sort the suffixes of `segments[indices]` in chunks of anchors; `prune` skips single-document anchors.

        Yields each chunk of segments and, per suffix, its segment index, offset in the segment and duplicate flag.
        """
        keys = self.keys(segments)[indices]
        order = np.argsort(keys)
        indices = indices[order]
        is_start = run_starts(keys[order])
        if prune:
            is_multi_doc = _in_mixed_groups(is_start, segments["doc_id"][indices])
            indices = indices[is_multi_doc]
            is_start = is_start[is_multi_doc]
        group_starts, group_sizes = run_bounds(is_start)
        for groups in slice_by_weight(group_sizes * self.reach, 2 * SORT_CHUNK_SIZE):
            members = slice(
                group_starts[groups.start],
                group_starts[groups.stop - 1] + group_sizes[groups.stop - 1],
            )
            chunk = segments.take(indices[members])
            counts = chunk["n"].astype(np.int64)
            rows = np.repeat(np.arange(len(chunk)), counts)
            offsets = concat_ranges(0, counts)
            positions = self._text_places(chunk)[rows] + offsets
            is_first_suffix = is_start[members][rows] & (offsets == 0)
            is_duplicate = find_duplicate_suffixes(
                chunk.view(np.uint8),
                positions,
                chunk["doc_id"][rows],
                is_first_suffix,
                self.depth,
            )
            yield chunk, rows, offsets, is_duplicate

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's anchor, with its hash in the high bits and its position in the low bits."""
        data = sliding_uint64(chunk)
        n = len(chunk) - self.anchor_bytes + 1
        minimizers = _hash_bytes(
            lambda offset: data[offset : offset + n], self.anchor_bytes
        )
        minimizers &= ~POSITION_MASK
        minimizers |= np.arange(n, dtype=np.uint64)
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        return minimizers

    def _cap(
        self, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split runs that are too long for one segment, which occur in periodic text."""
        n_parts = -(-counts // self.reach)
        offsets = concat_ranges(0, n_parts) * self.reach
        return np.repeat(starts, n_parts) + offsets, np.minimum(
            np.repeat(counts, n_parts) - offsets, self.reach
        )

    def _cut(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Extract the bytes of `counts` consecutive windows from each start, zero-padded to the segment width."""
        text = sliding_window_view(
            np.concatenate([data, np.zeros(self.width, np.uint8)]), self.width
        )[starts]
        text *= np.tri(self.width, dtype=np.uint8).take(counts + self.depth - 2, 0)
        return text.view(f"V{self.width}")[:, 0]

    def _text_places(self, segments: np.ndarray) -> np.ndarray:
        return (
            np.arange(len(segments)) * segments.itemsize + self.dtype.fields["text"][1]
        )

    @staticmethod
    def _runs(
        segments: np.ndarray, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Collapse consecutive suffixes of a segment into (doc_id, start, count) runs."""
        starts, counts = run_bounds(run_starts(rows, offsets - np.arange(len(offsets))))
        return (
            segments["doc_id"][rows[starts]],
            segments["start"][rows[starts]] + offsets[starts],
            counts,
        )


def find_duplicate_suffixes(
    data: np.ndarray,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    is_start: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return a mask of the suffixes at `positions` whose first `depth` bytes match a suffix with a smaller doc_id.

    The input is grouped, with `is_start` marking each group's first suffix. Each pass sorts and splits every group by
    the next digit. Groups confined to one document are dropped, and the remaining groups are the duplicate windows.
    """
    data = sliding_uint64(data)
    candidates = np.arange(len(positions))
    digit_bytes = min(6, (64 - len(positions).bit_length()) // 8)
    for offset in range(0, depth, digit_bytes):
        n_bits = 8 * min(digit_bytes, depth - offset)
        digits = data[positions[candidates] + offset].byteswap() >> np.uint64(
            64 - n_bits
        )
        unsorted = np.flatnonzero(_in_mixed_groups(is_start, digits))
        keys = (
            np.cumsum(is_start[unsorted], dtype=np.uint64) << np.uint64(n_bits)
            | digits[unsorted]
        )
        order = np.argsort(keys)
        candidates[unsorted], is_start[unsorted] = candidates[
            unsorted[order]
        ], run_starts(keys[order])
        is_multi_doc = _in_mixed_groups(is_start, doc_ids[candidates])
        candidates = candidates[is_multi_doc]
        is_start = is_start[is_multi_doc]

    group_starts, group_sizes = run_bounds(is_start)
    is_duplicate = np.zeros(len(positions), bool)
    is_duplicate[candidates] = doc_ids[candidates] > np.repeat(
        np.minimum.reduceat(doc_ids[candidates], group_starts), group_sizes
    )
    return is_duplicate


def _in_mixed_groups(is_start: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group has more than one distinct value."""
    group_starts, group_sizes = run_bounds(is_start)
    run_ids = np.cumsum(run_starts(values), dtype=np.int32)
    return np.repeat(
        run_ids[group_starts + group_sizes - 1] > run_ids[group_starts], group_sizes
    )


def _hash_bytes(read_uint64, length: int) -> np.ndarray:
    """Hash `length` bytes (at least 8), read 8 at a time by `read_uint64(offset)`. The high bits are best mixed."""
    hashes = read_uint64(length - 8) * GOLDEN_RATIO
    for offset in range(0, length - 8, 8):
        hashes ^= hashes >> 29
        hashes += read_uint64(offset)
        hashes *= GOLDEN_RATIO
    return hashes
