"""A small causal self-attention network in NumPy, with manual backpropagation.

A single attention head with a learned relative position bias (Vaswani et al. 2017; Raffel et al.
2020) is followed by a residual connection and tanh; the key projection is fused into the query
projection. The output is a two-level hierarchical softmax (Goodman 2001): first the class of the
next symbol, then the symbol within its class. All weights are stored in one flat vector, so that
model replicas are easy to average.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from thermoload.llm.tokens import prefix_sums, spread

# Logits are base 2. Clipping to this bound keeps their exponentials and ratios within float32 range.
MAX_SCORE = 55.0
ADAM_BETAS = (0.9, 0.98)
# Maximum size of the symbol-pair lookup table that is precomputed for scoring.
MAX_TABLE_CELLS = 1 << 22


@dataclass(frozen=True)
class Architecture:
    """Network dimensions, kept small because the model trains on and scores a whole corpus."""

    context: int = 16
    # Tokens between the starts of scoring windows; the rest of a window only provides context.
    stride: int = 12
    width: int = 16
    symbols: int = 1024
    classes: int = 24

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.context:
            raise ValueError(
                "The stride must lie between 1 and the length of the context."
            )
        if self.width % 2:
            raise ValueError("The width must be even.")


class WindowBatch(NamedTuple):
    """A batch of context windows, each from a single text."""

    # The preceding symbol for each window and position.
    inputs: np.ndarray
    # For the query positions at the end of each window: the target symbol, its index in the token
    # stream, and a mask that is false past the end of the text.
    targets: np.ndarray
    tokens: np.ndarray
    predicted: np.ndarray

    @property
    def distances(self) -> np.ndarray:
        """Distance from each query (row) back to each key (column); negative for future keys."""
        positions = np.arange(self.inputs.shape[1])
        return positions[-self.targets.shape[1] :, None] - positions


class _Weights(NamedTuple):
    embedding: np.ndarray
    query: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    # The last hidden unit is always 1, so the last column of each output layer is its bias.
    to_class: np.ndarray
    to_symbol: np.ndarray


def _exponentiate(scores: np.ndarray, score_bound: float = math.inf) -> None:
    if score_bound > MAX_SCORE and max(scores.max(), -scores.min()) > MAX_SCORE:
        np.clip(scores, -MAX_SCORE, MAX_SCORE, out=scores)
    np.exp2(scores, out=scores)


def _odds(queries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    odds = queries @ keys.mT
    _exponentiate(odds)
    return odds


def _project(
    rows: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``rows @ matrix`` as a single matmul; NumPy would otherwise run one per window."""
    out = np.empty_like(rows) if out is None else out
    flat_shape = (-1, len(matrix))
    np.matmul(rows.reshape(flat_shape), matrix, out=out.reshape(flat_shape))
    return out


def _scatter_add(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Apply ``table[indices] += rows``, accumulating duplicate indices, two values at a time."""
    pair_dtype = np.result_type(table, 1j)
    flat_indices = (
        np.arange(table.size // 2).reshape(len(table), -1).take(indices, axis=0)
    )
    np.add.at(
        table.reshape(-1).view(pair_dtype),
        flat_indices.ravel(),
        rows.reshape(-1).view(pair_dtype),
    )


class _Activations(NamedTuple):
    attention: np.ndarray
    attended: np.ndarray
    # The predicted positions sorted by target symbol, and the hidden state of each.
    places: np.ndarray
    hidden: np.ndarray


class _Outputs(NamedTuple):
    # Output weights per class: one row for every class, then one for each symbol in this class.
    by_class: list[np.ndarray]
    greatest_scores: list[float]


class _SoftmaxBlock(NamedTuple):
    """Class and symbol softmax terms for the hidden states whose targets share a class."""

    number: int
    symbols: slice
    states: slice
    # One row per class, then one per symbol in this class; ``odds`` has a column per hidden state.
    outputs: np.ndarray
    odds: np.ndarray
    # The two softmax denominators, and the flat index in ``odds`` of each state's target.
    totals: np.ndarray
    truth: np.ndarray


@dataclass(frozen=True)
class Network:
    """Attention network over a vocabulary whose symbol ids are contiguous within each class."""

    shape: Architecture
    # Class ``c`` has the symbols ``class_bounds[c]:class_bounds[c + 1]``.
    class_bounds: tuple[int, ...]
    # Beginning-of-sequence (BOS) symbol.
    start_symbol: int

    def _layout(self) -> list[tuple[int, ...]]:
        width = self.shape.width
        vocab_size = self.class_bounds[-1]
        proj_shape = (width, width)
        class_shape = (len(self.class_bounds) - 1, width)
        return [
            (vocab_size, width),
            proj_shape,
            proj_shape,
            (self.shape.context,),
            class_shape,
            (vocab_size, width),
        ]

    def _parts(self, vector: np.ndarray) -> _Weights:
        """Split a flat weight or gradient vector into per-layer views."""
        views, offset = [], 0
        for shape in self._layout():
            views.append(vector[offset : offset + math.prod(shape)].reshape(shape))
            offset += math.prod(shape)
        return _Weights(*views)

    @cached_property
    def _members(self) -> tuple[np.ndarray, np.ndarray]:
        """Each symbol's class id and its index within that class."""
        return spread(np.diff(self.class_bounds))

    def _outputs(self, weights: _Weights) -> _Outputs:
        layers = weights.to_class, weights.to_symbol
        by_class = [
            np.concatenate([weights.to_class, weights.to_symbol[start:end]])
            for start, end in pairwise(self.class_bounds)
        ]
        # Hidden units are in [-1, 1], so each row's L1 norm bounds its logit.
        class_norms, symbol_norms = (
            np.einsum("ij->i", np.abs(layer)) for layer in layers
        )
        max_symbol_norms = np.maximum.reduceat(symbol_norms, self.class_bounds[:-1])
        return _Outputs(
            by_class, np.maximum(max_symbol_norms, class_norms.max()).tolist()
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Initialize weights to predict the unigram ``frequencies`` and attend to nearby tokens."""
        rng = np.random.default_rng(seed)
        vector = np.zeros(sum(map(math.prod, self._layout())), np.float32)
        weights = self._parts(vector)
        weights.embedding[:] = rng.normal(0, 0.2, weights.embedding.shape)
        weights.value[:] = rng.normal(0, 0.1, weights.value.shape)
        weights.distance[:] = -3 * np.log1p(np.abs(np.arange(self.shape.context) - 1))
        class_freqs = np.add.reduceat(frequencies, self.class_bounds[:-1])
        symbol_probs = frequencies / np.repeat(class_freqs, np.diff(self.class_bounds))
        weights.to_class[:, -1], weights.to_symbol[:, -1] = np.log2(
            class_freqs
        ), np.log2(symbol_probs)
        return vector

    def windows(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        batch_size: int,
        seed: int | None = None,
    ) -> Iterator[WindowBatch]:
        """Yield batches of windows over concatenated texts, predicting every token exactly once.

        Scoring windows overlap. With a ``seed``, for training, they are disjoint and shuffled.
        """
        context = self.shape.context
        stride = self.shape.stride if seed is None else context
        offsets = prefix_sums(lengths)
        overlap = context - stride
        inputs = np.roll(symbols, 1)
        inputs[offsets[:-1]] = self.start_symbol

        def iter_batches(
            text_idx: np.ndarray, starts: np.ndarray, window_size: int, n_queries: int
        ):
            for i in range(0, len(text_idx), batch_size):
                last_idx = offsets[text_idx[i : i + batch_size, None] + 1] - 1
                positions = starts[i : i + batch_size, None] + np.arange(window_size)
                token_idx = positions[:, -n_queries:].copy()
                targets = symbols.take(token_idx, mode="clip")
                yield WindowBatch(
                    inputs.take(positions, mode="clip"),
                    targets,
                    token_idx,
                    token_idx <= last_idx,
                )

        if overlap:
            yield from iter_batches(
                np.arange(len(lengths)), offsets[:-1], overlap, overlap
            )
        text_idx, window_idx = spread(np.maximum(-((overlap - lengths) // stride), 0))
        if seed is not None:
            order = np.random.default_rng(seed).permutation(len(text_idx))
            text_idx, window_idx = text_idx[order], window_idx[order]
        yield from iter_batches(
            text_idx, offsets[text_idx] + window_idx * stride, context, stride
        )

    def _forward(
        self,
        weights: _Weights,
        windows: WindowBatch,
        embedded: np.ndarray,
        attention: np.ndarray,
    ) -> _Activations:
        """Run the forward pass from exponentiated scores, normalizing ``attention`` in place."""
        query_slice = slice(-windows.targets.shape[1], None)
        distances = windows.distances
        attention *= np.where(distances >= 0, np.exp2(weights.distance)[distances], 0)
        rows = attention.reshape(-1, attention.shape[2])
        rows *= 1 / rows.dot(np.ones((rows.shape[1], 1), rows.dtype))
        attended = attention @ embedded
        pre_activation = _project(attended, weights.value)
        pre_activation += embedded[:, query_slice]

        positions = np.flatnonzero(windows.predicted)
        positions = positions[
            np.argsort(windows.targets.take(positions), kind="stable")
        ]
        hidden = (
            np.tanh(pre_activation, out=pre_activation)
            .reshape(-1, self.shape.width)
            .take(positions, axis=0)
        )
        hidden[:, -1] = 1
        return _Activations(attention, attended, positions, hidden)

    def _blocks(
        self, layers: _Outputs, windows: WindowBatch, state: _Activations
    ) -> Iterator[_SoftmaxBlock]:
        targets = windows.targets.take(state.places).astype(np.int64)
        offsets = np.searchsorted(targets, self.class_bounds)
        n_classes = len(layers.by_class)
        class_ids, ranks = self._members
        row_starts = (n_classes + ranks) * np.diff(offsets)[class_ids] - offsets[
            class_ids
        ]
        target_idx = row_starts.take(targets) + np.arange(len(targets))
        sum_masks = np.repeat(
            np.eye(2, dtype=state.hidden.dtype), [n_classes, self.class_bounds[-1]], 1
        )
        spans = zip(pairwise(self.class_bounds), pairwise(offsets.tolist()))
        for class_id, (
            (symbol_start, symbol_end),
            (state_start, state_end),
        ) in enumerate(spans):
            if state_end > state_start:
                symbols = slice(symbol_start, symbol_end)
                states = slice(state_start, state_end)
                outputs = layers.by_class[class_id]
                odds = outputs @ state.hidden[states].T
                _exponentiate(odds, layers.greatest_scores[class_id])
                totals = sum_masks[:, : len(odds)] @ odds
                yield _SoftmaxBlock(
                    class_id, symbols, states, outputs, odds, totals, target_idx[states]
                )

    def log_probabilities(
        self, vector: np.ndarray, windows: WindowBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score a single batch with :meth:`Scorer.log_probabilities`."""
        return Scorer(self, vector).log_probabilities(windows)

    def gradient(self, vector: np.ndarray, windows: WindowBatch) -> np.ndarray:
        """Compute the gradient of a training batch's total negative log-likelihood, in bits."""
        weights = self._parts(vector)
        flat_grad = np.zeros_like(vector)
        embedded = weights.embedding.take(windows.inputs, axis=0)
        queries = (weights.embedding @ weights.query).take(windows.inputs, axis=0)
        state = self._forward(weights, windows, embedded, _odds(queries, embedded))
        grads = self._parts(flat_grad)

        grad_hidden = np.empty_like(state.hidden)
        n_classes = len(weights.to_class)
        for block in self._blocks(self._outputs(weights), windows, state):
            grad_logits, scales = block.odds, 1 / block.totals
            grad_logits[:n_classes] *= scales[0]
            grad_logits[n_classes:] *= scales[1]
            grad_logits[block.number] -= 1
            grad_logits.ravel()[block.truth] -= 1
            grad_outputs = grad_logits.dot(state.hidden[block.states])
            grads.to_class[:] += grad_outputs[:n_classes]
            grads.to_symbol[block.symbols] = grad_outputs[n_classes:]
            np.matmul(grad_logits.T, block.outputs, out=grad_hidden[block.states])
        hidden_sq = np.square(state.hidden, out=state.hidden)
        grad_hidden *= np.subtract(1, hidden_sq, out=hidden_sq)
        row_idx = np.zeros(windows.inputs.shape, np.int64)
        row_idx.put(state.places, np.arange(len(state.places)))
        grad_embedded = grad_hidden.take(row_idx, axis=0)
        grad_embedded[~windows.predicted] = 0

        grads.value[:] = (state.attended.mT @ grad_embedded).sum(axis=0)
        # Reuse buffers that are no longer needed, as they are still in the CPU cache.
        grad_attended = _project(grad_embedded, weights.value.T, out=state.attended)
        grad_term = state.attention.mT @ grad_attended
        grad_embedded += grad_term
        grad_scores = grad_attended @ embedded.mT
        grad_scores -= np.einsum("wqk,wqk->wq", grad_scores, state.attention)[..., None]
        grad_scores *= state.attention
        grad_scores *= math.log(2)
        causal_mask = windows.distances >= 0
        grads.distance[:] = np.bincount(
            windows.distances[causal_mask], grad_scores.sum(axis=0)[causal_mask]
        )

        grad_queries = np.matmul(grad_scores, embedded, out=grad_attended)
        grads.query[:] = (embedded.mT @ grad_queries).sum(axis=0)
        grad_embedded += np.matmul(grad_scores.mT, queries, out=grad_term)
        grad_embedded += _project(grad_queries, weights.query.T, out=grad_term)
        _scatter_add(grads.embedding, windows.inputs, grad_embedded)
        return flat_grad

    def train(
        self,
        vector: np.ndarray,
        batches: Iterator[WindowBatch],
        lr_schedule: Callable[[int], float],
    ) -> np.ndarray:
        """Run one Adam step (Kingma and Ba 2015) per batch and return the updated weights.

        ``lr_schedule`` maps the number of tokens seen so far to the learning rate.
        """
        vector, exp_avg, exp_avg_sq = (
            vector.copy(),
            np.zeros_like(vector),
            np.zeros_like(vector),
        )
        (beta1, beta2), tokens_seen = ADAM_BETAS, 0
        for step, windows in enumerate(batches, start=1):
            gradient = self.gradient(vector, windows)
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (np.square(gradient) - exp_avg_sq)
            # The first moment is not bias-corrected, which makes the first steps a warm-up.
            vector -= (
                lr_schedule(tokens_seen)
                * exp_avg
                / (np.sqrt(exp_avg_sq / (1 - beta2**step)) + 1e-4)
            )
            tokens_seen += int(np.count_nonzero(windows.predicted))
        return vector


@dataclass(frozen=True)
class Scorer:
    """A network with frozen weights. Values that depend only on the weights are lazily cached.

    These include a lookup table of unnormalized attention weights for every pair of symbols.
    """

    network: Network
    vector: np.ndarray

    @cached_property
    def _weights(self) -> _Weights:
        return self.network._parts(self.vector)

    @cached_property
    def _outputs(self) -> _Outputs:
        return self.network._outputs(self._weights)

    @cached_property
    def _queries(self) -> np.ndarray:
        return self._weights.embedding @ self._weights.query

    @cached_property
    def _pair_odds(self) -> np.ndarray:
        return _odds(self._queries, self._weights.embedding)

    def _forward(self, windows: WindowBatch) -> _Activations:
        inputs = windows.inputs.astype(np.intp)
        vocab_size = len(self._queries)
        query_ids = inputs[:, -windows.targets.shape[1] :]
        embedded = self._weights.embedding.take(inputs, axis=0)
        if vocab_size**2 > MAX_TABLE_CELLS:
            odds = _odds(self._queries.take(query_ids, axis=0), embedded)
        else:
            odds = self._pair_odds.take(
                vocab_size * query_ids[:, :, None] + inputs[:, None], mode="wrap"
            )
        return self.network._forward(self._weights, windows, embedded, odds)

    def log_probabilities(self, windows: WindowBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the predicted tokens and their natural log probabilities."""
        state = self._forward(windows)
        class_probs, symbol_probs = np.empty((2, len(state.places)), state.hidden.dtype)
        for block in self.network._blocks(self._outputs, windows, state):
            np.divide(
                block.odds[block.number], block.totals[0], out=class_probs[block.states]
            )
            np.divide(
                block.odds.take(block.truth),
                block.totals[1],
                out=symbol_probs[block.states],
            )
        return windows.tokens.take(state.places), np.log(class_probs) + np.log(
            symbol_probs
        )
