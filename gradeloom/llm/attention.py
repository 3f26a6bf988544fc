"""A single-layer causal self-attention language model with manual backpropagation.

Each text is split into overlapping windows. The first `OVERLAP` tokens of a window are context only, and each
remaining token is predicted from all preceding ones, so every token in the text is scored exactly once.

The single head fuses its query and key projections into one matrix, and its output is added to the token embedding
as a residual connection. A two-level hierarchical softmax predicts a class, then a token in that class (Goodman 2001).
It costs about the square root of the vocabulary size and still gives an exact distribution. All logits are base 2.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gradeloom.llm.arrays import lengths_to_offsets, concat_ranges, sum_by_offsets
from gradeloom.llm.learning import Adam, ScratchBuffers

WINDOW, OVERLAP = 32, 8
STRIDE = WINDOW - OVERLAP
WIDTH = 16
BATCH_WINDOWS, SCORED_WINDOWS = 384, 1_536
# Each layer processes a batch in chunks that fit in the CPU cache.
PART_WINDOWS, PART_POSITIONS = 128, 1_520
# Number of values per cache line.
LINE = 16
CAUSAL_MASK = np.tri(STRIDE, WINDOW, OVERLAP, np.float32)
# Hidden units, weights and attention scores are bounded, so no exponential can overflow in single precision.
WEIGHT_LIMIT, SCORE_LIMIT = 5.0, 40.0
# The last hidden unit is fixed to this constant to provide the output layers' bias.
BIAS_UNIT = 4.0
LN_2 = math.log(2)
# Multiplying by this matrix copies the last unit to all units, which is faster than broadcasting along short rows.
BROADCAST_LAST_UNIT = np.eye(WIDTH, dtype=np.float32)[:, -1:].repeat(WIDTH, 1)


class Weights(NamedTuple):
    """Views into the flat parameter vector, which is updated, transferred and averaged as a whole."""

    embedding: np.ndarray
    query_key: np.ndarray
    position_bias: np.ndarray
    value: np.ndarray
    # One row per token, followed by one row per class.
    output: np.ndarray


class _TargetGroups(NamedTuple):
    """A batch's prediction positions grouped by target class, with each class padded to whole cache lines.

    Padding indices lie beyond the batch's last position. Each group covers positions of a single class, stored as
    slices of `_rivals` and `positions`. `answers` indexes each target class and token in its group's flattened logits.
    """

    positions: np.ndarray
    answers: np.ndarray
    groups: list[tuple[slice, slice]]


@dataclass(frozen=True)
class AttentionModel:
    """Model architecture for token IDs 0, 1, ... with descending `frequencies`. Weights are passed in."""

    frequencies: np.ndarray

    @property
    def padding(self) -> int:
        """Return the token ID that pads both ends of a text. It is used as input but never as a target."""
        return len(self.frequencies)

    @cached_property
    def class_bounds(self) -> np.ndarray:
        """Return class boundaries that roughly balance total sqrt(frequency), so frequent tokens get small classes."""
        mass = np.cumsum(np.sqrt(self.frequencies))
        n_classes = math.ceil(math.sqrt(len(self.frequencies)) / 2)
        return np.unique(
            [
                0,
                *np.searchsorted(mass, mass[-1] * np.arange(n_classes) / n_classes),
                len(mass),
            ]
        )

    @cached_property
    def class_of(self) -> np.ndarray:
        """Map each token ID to its class. The padding token is alone in the last class."""
        n_classes = len(self.class_bounds)
        return np.repeat(
            np.arange(n_classes, dtype=np.min_scalar_type(n_classes)),
            [*np.diff(self.class_bounds), 1],
        )

    def weights(self, params: np.ndarray) -> Weights:
        ends = accumulate(map(math.prod, self._shapes))
        return Weights(
            *(
                params[end - math.prod(shape) : end].reshape(shape)
                for shape, end in zip(self._shapes, ends)
            )
        )

    def initial(self, seed: int) -> np.ndarray:
        """Initialise random weights whose predictions match the unigram distribution."""
        params = np.random.default_rng(seed).normal(
            0, WIDTH**-0.5, sum(map(math.prod, self._shapes))
        )
        w = self.weights(params)
        w.position_bias[:] = -np.log2(
            np.maximum(np.arange(OVERLAP, WINDOW)[:, None] - np.arange(WINDOW), 1)
        )
        freqs_by_class = np.split(self.frequencies, self.class_bounds[1:-1])
        log_freqs = [
            np.log2(counts)
            for counts in (*freqs_by_class, list(map(sum, freqs_by_class)))
        ]
        w.output[:] = 0
        w.output[:, -1] = (
            np.concatenate([group - group.mean() for group in log_freqs]) / BIAS_UNIT
        )
        return params.clip(-WEIGHT_LIMIT, WEIGHT_LIMIT).astype(np.float32)

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sliding windows, each extended by its next token, and each text's offset into them."""
        lengths = np.diff(offsets)
        counts = -(-lengths // STRIDE)
        text_starts = lengths_to_offsets(counts * STRIDE + OVERLAP + 1)
        padded = np.full(text_starts[-1] + WINDOW + 1, self.padding)
        padded[concat_ranges(text_starts[:-1] + OVERLAP + 1, lengths)] = token_ids
        window_starts = (
            np.repeat(text_starts[:-1], counts) + concat_ranges(0, counts) * STRIDE
        )
        return sliding_window_view(padded, WINDOW + 1)[
            window_starts
        ], lengths_to_offsets(counts)

    def log2_probabilities(
        self, params: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute the base-2 log probability of each text."""
        w, (windows, window_offsets) = self.weights(params), self.windows(
            token_ids, offsets
        )
        sums = np.zeros(len(windows))
        scratch = ScratchBuffers(params.dtype)
        output = scratch.rows("output", w.output, self._rivals)
        for start in range(0, len(windows), SCORED_WINDOWS):
            batch = windows[start : start + SCORED_WINDOWS]
            (positions, targets, groups), hidden = (
                self._choices(batch),
                _AttentionPass(w, batch, scratch).hidden,
            )
            target_logits = scratch.empty("chosen", targets.shape)
            exp_sums = scratch.empty("totals", targets.shape)
            for candidates, rows in groups:
                hidden_t = scratch.copy(
                    "units", scratch.rows("group", hidden, positions[rows]).T
                )
                logits = scratch.product("logits", output[candidates], hidden_t)
                target_logits[:, rows] = logits.take(targets[:, rows])
                np.matmul(
                    self._levels[:, candidates],
                    np.exp2(logits, logits),
                    exp_sums[:, rows],
                )
            log_probs = (target_logits - np.log2(exp_sums, exp_sums)).sum(0)
            sums[start : start + len(batch)] = np.bincount(
                positions // STRIDE, log_probs, len(batch)
            )[: len(batch)]
        return sum_by_offsets(sums, window_offsets)

    def gradient(
        self,
        params: np.ndarray,
        windows: np.ndarray,
        scratch: ScratchBuffers | None = None,
    ) -> np.ndarray:
        """Compute the gradient of the cross-entropy loss in bits, summed over the windows."""
        flat_grad = np.zeros_like(params)
        scratch = scratch or ScratchBuffers(params.dtype)
        n_classes = len(self.class_bounds) - 1
        w = self.weights(params)
        grads = self.weights(flat_grad)
        (positions, targets, groups), attention = self._choices(
            windows
        ), _AttentionPass(w, windows, scratch, learns=True)
        output = scratch.rows("output", w.output, self._rivals)
        d_output = np.zeros_like(output)
        d_grouped = scratch.empty("by_chosen", (len(positions) + 1, WIDTH))
        for candidates, rows in groups:
            hidden = scratch.rows("group", attention.hidden, positions[rows])
            d_logits = scratch.product(
                "logits", output[candidates], scratch.copy("units", hidden.T)
            )
            levels = self._levels[:, candidates]
            group_targets = targets[:, rows].ravel()
            d_logits *= scratch.product(
                "shares", levels.T, np.reciprocal(levels @ np.exp2(d_logits, d_logits))
            )
            d_logits.ravel()[group_targets] = d_logits.take(group_targets) - 1
            d_output[candidates] += d_logits @ hidden
            np.matmul(d_logits.T, output[candidates], d_grouped[rows])
        d_classes, d_tokens = (
            d_output.compress(level, 0) for level in self._levels > 0
        )
        grads.output[:] = np.concatenate(
            [d_tokens, d_classes.reshape(n_classes, -1, WIDTH).sum(0)]
        )

        # Map padded positions to a trailing row of zeros.
        row_map, d_grouped[-1] = (
            np.full(len(windows) * STRIDE + n_classes * LINE, len(positions)),
            0,
        )
        row_map[positions] = np.arange(len(positions))
        attention.backward(d_grouped, row_map, grads)
        return flat_grad

    def train(
        self,
        params: np.ndarray,
        windows: np.ndarray,
        lr_range: tuple[float, float],
        seed: int,
    ) -> np.ndarray:
        """Return new weights after one shuffled epoch, with a linear learning rate schedule over `lr_range`."""
        scratch = ScratchBuffers(params.dtype)
        order = np.random.default_rng(seed).permutation(len(windows))
        params = scratch.copy("weights", params)
        optimiser = Adam([params])
        batches = np.array_split(order, math.ceil(len(order) / BATCH_WINDOWS))
        for batch, lr in zip(
            batches, np.linspace(*lr_range, len(batches), endpoint=False).tolist()
        ):
            optimiser.step([self.gradient(params, windows.take(batch, 0), scratch)], lr)
            params.clip(-WEIGHT_LIMIT, WEIGHT_LIMIT, out=params)
        return params

    @cached_property
    def _shapes(self) -> list[tuple[int, int]]:
        square = (WIDTH, WIDTH)
        n_outputs = self.padding + len(self.class_bounds) - 1
        return [
            (self.padding + 1, WIDTH),
            square,
            (STRIDE, WINDOW),
            square,
            (n_outputs, WIDTH),
        ]

    @cached_property
    def _rivals(self) -> np.ndarray:
        """Concatenate each class's softmax candidates as `output` row indices: all classes, then its own tokens."""
        classes = self.padding + np.arange(len(self.class_bounds) - 1)
        tokens_by_class = np.split(np.arange(self.padding), self.class_bounds[1:-1])
        return np.concatenate(
            [rows for token_ids in tokens_by_class for rows in (classes, token_ids)]
        )

    @cached_property
    def _levels(self) -> np.ndarray:
        """Return class and token masks over `_rivals`, so one matmul computes both softmax denominators."""
        return np.array(
            [self._rivals >= self.padding, self._rivals < self.padding], np.float32
        )

    @cached_property
    def _answer_rows(self) -> np.ndarray:
        """Return two rows: the indices of each token's class and of the token itself in its slice of `_rivals`."""
        sizes = np.diff(self.class_bounds)
        return np.array([self.class_of[:-1], concat_ranges(len(sizes), sizes)])

    def _choices(self, windows: np.ndarray) -> _TargetGroups:
        bounds = self.class_bounds
        n_classes = len(self.class_bounds) - 1
        labels = windows[:, OVERLAP + 1 :].ravel()
        counts = np.add.reduceat(
            np.bincount(labels, minlength=self.padding + 1), bounds
        )[:-1]
        labels = np.append(labels, bounds[:-1].repeat(-counts % LINE))
        counts = counts + -counts % LINE
        positions = np.argsort(self.class_of.take(labels), kind="stable")[
            : counts.sum()
        ]

        n_groups = -(-counts // PART_POSITIONS)
        classes = np.arange(n_classes).repeat(n_groups)
        sizes = np.minimum(
            counts[classes] - concat_ranges(0, n_groups) * PART_POSITIONS,
            PART_POSITIONS,
        )
        targets = self._answer_rows.take(labels.take(positions), 1) * sizes.repeat(
            sizes
        ) + concat_ranges(0, sizes)
        candidates = (bounds + n_classes * np.arange(n_classes + 1)).tolist()
        rows = lengths_to_offsets(sizes).tolist()
        groups = [
            (slice(*candidates[c : c + 2]), slice(*rows[i : i + 2]))
            for i, c in enumerate(classes.tolist())
        ]
        return _TargetGroups(positions, targets, groups)


class _AttentionPass:
    """Forward and backward pass for one batch. `hidden` has a row per prediction position plus a trailing zero row."""

    def __init__(
        self,
        w: Weights,
        windows: np.ndarray,
        scratch: ScratchBuffers,
        learns: bool = False,
    ):
        self.w = w
        self.scratch = scratch
        self.inputs = windows[:, :-1].copy()
        self.prior = scratch.copy("prior", np.exp2(w.position_bias) * CAUSAL_MASK)
        self.hidden = scratch.empty("hidden", (len(windows) * STRIDE + 1, WIDTH))
        self.hidden[-1] = 0
        # Only the backward pass needs each chunk's activations, so during inference all chunks share the same buffers.
        starts = range(0, len(windows), PART_WINDOWS)
        self.parts = [
            self._forward(
                start, min(start + PART_WINDOWS, len(windows)), start * learns
            )
            for start in starts
        ]

    def _forward(self, start: int, stop: int, buffer_id: int) -> tuple:
        w = self.w
        scratch = self.scratch
        rows = slice(start * STRIDE, stop * STRIDE)
        embedded = scratch.rows(
            ("embedded", buffer_id), w.embedding, self.inputs[start:stop]
        )
        # Fix the last unit to 1 so the matmul that computes the context also sums the attention weights.
        embedded[:, :, -1] = 1
        keys = scratch.copy(("keys", buffer_id), embedded.mT)
        residual = scratch.copy(("own", buffer_id), embedded[:, OVERLAP:]).reshape(
            -1, WIDTH
        )
        queries = scratch.product(
            ("queries", buffer_id), residual, w.query_key
        ).reshape(-1, STRIDE, WIDTH)

        # Unnormalised attention weights; the division by `exp_sums` is applied to the context instead.
        attn = scratch.product(("odds", buffer_id), queries, keys)
        np.exp2(attn.clip(-SCORE_LIMIT, SCORE_LIMIT, attn), attn)
        attn *= self.prior
        context = scratch.product(("context", buffer_id), attn, embedded).reshape(
            -1, WIDTH
        )
        exp_sums = scratch.product(("totals", buffer_id), context, BROADCAST_LAST_UNIT)
        context /= exp_sums

        hidden = np.matmul(context, w.value, self.hidden[rows])
        hidden += residual
        np.tanh(hidden, hidden)[:, -1] = BIAS_UNIT
        return (
            self.inputs[start:stop],
            rows,
            embedded,
            keys,
            residual,
            queries,
            attn,
            context,
            exp_sums,
        )

    def backward(
        self, d_grouped: np.ndarray, row_map: np.ndarray, grads: Weights
    ) -> None:
        """Accumulate `grads` below the output layer, given position p's hidden gradient in `d_grouped[row_map[p]]`."""
        w = self.w
        scratch = self.scratch
        ones = np.ones(max(PART_WINDOWS, WIDTH), d_grouped.dtype)
        value_t = scratch.copy("value", w.value.T)
        query_key_t = scratch.copy("query_key", w.query_key.T * LN_2)
        # View pairs of units as complex numbers to scatter-add two at a time.
        pair_dtype = np.result_type(d_grouped, np.complex64)
        n_pairs = WIDTH // 2
        pair_indices = np.arange(len(grads.embedding) * n_pairs).reshape(-1, n_pairs)
        for (
            inputs,
            rows,
            embedded,
            keys,
            residual,
            queries,
            attn,
            context,
            exp_sums,
        ) in reversed(self.parts):
            d_hidden = scratch.rows("by_hidden", d_grouped, row_map[rows])
            squares = np.square(
                self.hidden[rows], scratch.empty("term", residual.shape)
            )
            d_hidden *= np.subtract(1, squares, squares)
            d_hidden[:, -1] = 0
            grads.value[:] += context.T @ d_hidden

            # The last unit holds the softmax denominator, so it receives the gradient of the normalisation.
            d_context = scratch.product("by_mixed", d_hidden, value_t)
            d_context /= exp_sums
            d_context[:, -1] -= np.multiply(d_context, context, squares) @ ones[:WIDTH]
            d_context = d_context.reshape(queries.shape)
            d_embedded = scratch.product("by_embedded", attn.mT, d_context)
            # This omits a factor of LN_2, which is cheaper to apply to the gradients derived from it.
            d_scores = scratch.product("term", d_context, keys)
            d_scores *= attn
            grads.position_bias[:] += (
                ones[: len(attn)] @ d_scores.reshape(len(attn), -1) * LN_2
            ).reshape(STRIDE, WINDOW)
            d_queries = scratch.product("by_mixed", d_scores, embedded).reshape(
                residual.shape
            )
            queries *= LN_2
            d_embedded += np.matmul(d_scores.mT, queries, embedded)
            grads.query_key[:] += residual.T @ d_queries * LN_2

            d_hidden += np.matmul(d_queries, query_key_t, residual)
            d_embedded[:, OVERLAP:] += d_hidden.reshape(queries.shape)
            np.add.at(
                grads.embedding.view(pair_dtype).ravel(),
                pair_indices.take(inputs, 0).ravel(),
                d_embedded.view(pair_dtype).ravel(),
            )
        grads.embedding[:, -1] = 0
