"""A single-layer causal self-attention language model, small enough to train on a full corpus without GPUs.

Each position attends to itself and earlier positions in its window, using content and a learned
relative position bias. With a single head, the query and key projections merge into one matrix, as
do the value and output projections. An exact two-level hierarchical softmax predicts the next token's
class and then the token within it (Mikolov et al., 2011). Both levels use corpus frequencies as priors.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

from debutcast.llm.batches import (
    is_first_of_run,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from debutcast.llm.optimizer import Weights

# Bound on logit magnitude, so that sums of exponentials do not overflow float32.
MAX_EXPONENT = 40

# Number of windows per attention chunk, and number of logits per matrix multiplication.
WINDOWS_AT_ONCE = 64
LOGITS_PER_PRODUCT = 1 << 15


@dataclass(frozen=True)
class TokenClasses:
    """The model's vocabulary *entries*, sorted by descending frequency and split into classes at ``bounds``.

    ``entry_of`` maps each token id to its entry. Ids unseen in training share a single entry, and
    ``log_share`` is the log of the fraction of an entry's probability assigned to each of its ids.
    """

    entry_of: np.ndarray
    log_share: np.ndarray
    class_of: np.ndarray
    bounds: np.ndarray
    frequency: np.ndarray
    class_frequency: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> TokenClasses:
        """Build classes of equal total square-root frequency, minimizing the average cost of the two softmaxes."""
        merged_ids = np.where(counts > 0, np.arange(len(counts)), counts.argmin())
        smoothed_counts = np.bincount(
            merged_ids,
            counts + 0.5 / np.bincount(merged_ids)[merged_ids] ** 0.5,
            len(counts),
        )
        order = np.argsort(-smoothed_counts, kind="stable")
        frequency = (
            smoothed_counts[order[: np.count_nonzero(smoothed_counts)]]
            / smoothed_counts.sum()
        )
        bounds = np.flatnonzero(
            np.append(is_first_of_run(np.sqrt(frequency).cumsum().astype(int)), True)
        )
        entry_of = np.argsort(order)[merged_ids].astype(np.int32)
        return cls(
            entry_of,
            -np.log(np.bincount(entry_of)),
            segment_ids(np.diff(bounds)).astype(np.min_scalar_type(len(bounds))),
            bounds,
            frequency.astype(np.float32),
            np.add.reduceat(frequency, bounds[:-1]).astype(np.float32),
        )

    @cached_property
    def options(self) -> _SoftmaxCandidates:
        """The softmax candidates for each class: all classes, followed by the entries in that class."""
        num_classes = len(self.class_frequency)
        rows_by_class = [
            np.r_[:num_classes, num_classes + low : num_classes + high]
            for low, high in pairwise(self.bounds)
        ]
        rows = np.concatenate(rows_by_class)
        bounds = sizes_to_offsets(num_classes + np.diff(self.bounds)).tolist()
        return _SoftmaxCandidates(
            rows,
            np.log(np.append(self.class_frequency, self.frequency), dtype=np.float64),
            np.stack([rows < num_classes, rows >= num_classes]).astype(np.float32),
            [slice(*pair) for pair in pairwise(bounds)],
            concat_ranges(num_classes, np.diff(self.bounds)),
        )


class _SoftmaxCandidates(NamedTuple):
    """Concatenated per-class candidates, as ``rows`` of a table of all classes followed by all entries.

    ``log_prior`` has one value per table row, and ``levels`` masks the candidates of each softmax level.
    ``lists`` holds each class's slice of candidates, and ``place`` is each entry's index within its slice.
    """

    rows: np.ndarray
    log_prior: np.ndarray
    levels: np.ndarray
    lists: list[slice]
    place: np.ndarray


class _Exponential(NamedTuple):
    """An implementation of ``exp(x)`` as ``power(scale * x)``."""

    power: np.ufunc
    scale: float

    @classmethod
    def fastest(cls) -> _Exponential:
        """Use ``exp2`` if numpy has a SIMD kernel for it: it is then twice as fast as ``exp``, otherwise far slower."""
        cpu_target = (
            opt_func_info("^exp2$")
            .get("exp2", {})
            .get("ff", {})
            .get("current", "baseline")
        )
        return (
            cls(np.exp, 1.0)
            if cpu_target.startswith("baseline")
            else cls(np.exp2, 1 / math.log(2))
        )


class Windows(NamedTuple):
    """Sliding windows over the concatenated tokens of consecutive documents.

    Each window begins at offset ``start``, belongs to document ``row``, and scores its positions
    from ``first`` (inclusive) to ``stop`` (exclusive).
    """

    row: np.ndarray
    start: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    @classmethod
    def over(cls, lengths: np.ndarray, context: int, overlap: int) -> Windows:
        """Build windows that score each token once. Consecutive windows of a document share ``overlap`` tokens."""
        stride = context - overlap
        window_counts = np.maximum(-(-(lengths - overlap) // stride), 1)
        row = segment_ids(window_counts)
        offset = concat_ranges(0, window_counts) * stride
        return cls(
            row,
            sizes_to_offsets(lengths)[row] + offset,
            np.where(offset > 0, overlap, 0),
            lengths[row] - offset,
        )

    def batch(
        self, tokens: np.ndarray, indices: np.ndarray | slice, context: int
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, targets and loss mask for the selected windows.

        Every document ends with the EOS token, so EOS is also the input preceding each document's first token.
        """
        spans = tokens.take(
            self.start[indices, None] + np.arange(-1, context), mode="wrap"
        )
        position = np.arange(context)
        loss_mask = (position >= self.first[indices, None]) & (
            position < self.stop[indices, None]
        )
        return spans[:, :-1], spans[:, 1:], loss_mask


class _Activations(NamedTuple):
    """Forward-pass activations of the attention layer for a chunk of windows.

    ``attention`` and ``attended`` are unnormalized; ``mixed``, their input to ``hidden``, is divided by ``totals``.
    """

    embedded: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    totals: np.ndarray
    attended: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class _AttentionLayer:
    """Masked attention followed by a hidden layer, for the positions of ``inputs`` that have a row in ``mask``.

    Values that depend only on the token are computed once per distinct entry in the batch.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        exponential: _Exponential,
    ):
        self._weights = weights
        self._mask = mask
        self._power = exponential.power
        self._largest = MAX_EXPONENT * exponential.scale
        entry_counts = np.bincount(inputs.ravel())
        self._entries = np.flatnonzero(entry_counts)
        self._uses = entry_counts[self._entries]
        self._inputs = (np.cumsum(entry_counts > 0) - 1).take(inputs)
        self._asking = np.ascontiguousarray(self._inputs[:, -len(mask) :])
        self._embedded = weights["embedding"].take(self._entries, axis=0)
        self._queries, self._own = (
            self._embedded @ weights["query"],
            self._embedded @ weights["own"],
        )
        self._scaled_queries, self.width = (
            self._queries * exponential.scale,
            self._embedded.shape[1],
        )
        self._per_position, self._per_feature = np.ones(
            mask.shape[1], mask.dtype
        ), np.ones(self.width, mask.dtype)

    def forward(self, chunk: slice, hidden: np.ndarray) -> _Activations:
        """Run the forward pass for a ``chunk`` of windows, writing to ``hidden`` in place."""
        embedded = self._embedded.take(self._inputs[chunk], axis=0)
        query_ids = self._asking[chunk]
        # An extra feature of -1 lets the backward pass subtract a per-row scalar within the matmul with the keys.
        keys = np.empty(
            (len(embedded), self.width + 1, embedded.shape[1]), embedded.dtype
        )
        keys[:, :-1], keys[:, -1] = embedded.mT, -1
        attention = self._scaled_queries.take(query_ids, axis=0) @ keys[:, :-1]
        if self._may_overflow:
            attention.clip(-self._largest, self._largest, out=attention)
        self._power(attention, out=attention)
        attention *= self._mask
        totals = self._for_each_feature(
            _flatten_windows(attention) @ self._per_position
        )
        attended = attention @ embedded
        mixed = _flatten_windows(attended) @ self._weights["attended"]
        mixed /= totals
        preactivation = self._own.take(query_ids.ravel(), axis=0)
        preactivation += mixed
        states = np.tanh(preactivation, out=_flatten_windows(hidden[chunk]))
        return _Activations(embedded, keys, attention, totals, attended, mixed, states)

    def backward(
        self,
        forward_passes: Iterable[tuple[slice, _Activations]],
        grad_hidden: np.ndarray,
        gradient: Weights,
    ) -> None:
        """Backpropagate into a zeroed ``gradient``. Overwrites the saved activations and ``grad_hidden``."""
        grad_embedded = np.empty((*self._inputs.shape, self.width), grad_hidden.dtype)
        grad_bias = np.zeros_like(self._mask)
        weights_t = {
            name: np.ascontiguousarray(self._weights[name].T)
            for name in ("attended", "own", "query")
        }
        query_slice = np.s_[:, -len(grad_bias) :]
        for chunk, activations in forward_passes:
            grad_preactivation = _flatten_windows(grad_hidden[chunk])
            tanh_derivative = np.square(activations.hidden, out=activations.hidden)
            grad_preactivation *= np.subtract(1, tanh_derivative, out=tanh_derivative)
            grad_mixed = np.divide(
                grad_preactivation, activations.totals, out=tanh_derivative
            )
            gradient["attended"][:] += (
                _flatten_windows(activations.attended).T @ grad_mixed
            )
            grad_attended = np.empty(
                (*activations.attended.shape[:2], self.width + 1), grad_hidden.dtype
            )
            np.matmul(
                grad_mixed,
                weights_t["attended"],
                out=_flatten_windows(grad_attended)[:, :-1],
            )
            _flatten_windows(grad_attended)[:, -1] = (
                np.multiply(grad_mixed, activations.mixed, out=grad_mixed)
                @ self._per_feature
            )
            grad_logits = grad_attended @ activations.keys
            grad_logits *= activations.attention
            grad_bias += grad_logits.sum(axis=0)
            grad_inputs = np.matmul(
                activations.attention.mT,
                grad_attended[..., :-1],
                out=grad_embedded[chunk],
            )
            grad_inputs += grad_logits.mT @ self._queries.take(
                self._asking[chunk], axis=0
            )
            for name, grad_output in (
                ("own", grad_preactivation),
                ("query", _flatten_windows(grad_logits @ activations.embedded)),
            ):
                gradient[name][:] += (
                    _flatten_windows(activations.embedded[query_slice]).T @ grad_output
                )
                grad_inputs[query_slice] += (grad_output @ weights_t[name]).reshape(
                    activations.attended.shape
                )

        gradient["recency"][:] = np.bincount(
            abs(_relative_positions(*grad_bias.shape)).ravel(), grad_bias.ravel()
        )
        gradient["embedding"][self._entries] = self._per_entry(grad_embedded)

    def _for_each_feature(self, values: np.ndarray) -> np.ndarray:
        """Repeat each token's value across features. An outer product is faster than broadcasting over short rows."""
        return np.dot(values[:, None], self._per_feature[None])

    @cached_property
    def _may_overflow(self) -> bool:
        """Whether attention logits may need clipping. The largest query norm times the largest key norm bounds them."""
        max_query_sq_norm, max_key_sq_norm = (
            (np.square(vectors) @ self._per_feature).max()
            for vectors in (self._queries, self._embedded)
        )
        return max_query_sq_norm * max_key_sq_norm > MAX_EXPONENT**2

    def _per_entry(self, grads: np.ndarray) -> np.ndarray:
        """Sum the per-position gradients by vocabulary entry."""
        # Narrow integer types sort in linear time (radix sort).
        order = np.argsort(
            self._inputs.astype(np.min_scalar_type(len(self._entries))),
            axis=None,
            kind="stable",
        )
        # ``reduceat`` processes one column at a time, so a complex view reduces two features per pass.
        view_dtype = (
            grads.dtype if self.width % 2 else np.result_type(grads, np.complex64)
        )
        sorted_grads = _flatten_windows(grads).take(order, axis=0).view(view_dtype)
        return np.add.reduceat(sorted_grads, sizes_to_offsets(self._uses)[:-1]).view(
            grads.dtype
        )


@dataclass(frozen=True)
class AttentionModel:
    """An attention language model with parameters ``weights`` over the vocabulary entries in ``classes``."""

    classes: TokenClasses
    weights: Weights

    @classmethod
    def untrained(cls, counts: np.ndarray, width: int, context: int) -> AttentionModel:
        """Initialize a model that predicts the smoothed unigram frequencies of the given token counts."""
        classes = TokenClasses.of(counts)
        rng = np.random.default_rng(0)
        weights = Weights.of(
            embedding=rng.normal(0, 0.5, (len(classes.frequency), width)),
            query=rng.normal(0, 0.5 / width, (width, width)),
            recency=-0.75 * np.log1p(np.arange(context)),
            own=rng.normal(0, width**-0.5, (width, width)),
            attended=rng.normal(0, width**-0.5, (width, width)),
            to_class=np.zeros((len(classes.class_frequency), width)),
            to_entry=np.zeros((len(classes.frequency), width)),
        )
        return cls(classes, weights)

    def log_probabilities(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
        gradient: Weights | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each target entry in a batch, or 0 where ``loss_mask`` is false.

        If a zeroed ``gradient`` is given, fill it with the gradient of the mean negative log-likelihood.
        """
        # Positions before the first scored one serve only as keys and values.
        context = inputs.shape[1]
        prefix_len = loss_mask.any(axis=0).argmax()
        distance = _relative_positions(context - prefix_len, context)
        mask = np.exp(self.weights["recency"])[distance] * (distance >= 0)
        layer = _AttentionLayer(self.weights, inputs, mask, self._exponential)
        hidden = np.empty((len(inputs), len(mask), layer.width), mask.dtype)
        chunks = [
            slice(start, start + WINDOWS_AT_ONCE)
            for start in range(0, len(inputs), WINDOWS_AT_ONCE)
        ]
        # Retain activations only if the backward pass needs them.
        forward_passes = deque(
            ((chunk, layer.forward(chunk, hidden)) for chunk in chunks),
            0 if gradient is None else None,
        )

        log_probs = np.zeros(inputs.shape)
        log_probs[:, prefix_len:], grad_hidden = self._predict(
            hidden, targets[:, prefix_len:], loss_mask[:, prefix_len:], gradient
        )
        if gradient is not None:
            layer.backward(forward_passes, grad_hidden, gradient)
            gradient.flat[:] /= int(np.count_nonzero(loss_mask))
        return log_probs

    def limit_logits(self) -> None:
        """Clip the output weights to keep logits within ``MAX_EXPONENT``, given hidden values in [-1, 1]."""
        for name in ("to_class", "to_entry"):
            bound = MAX_EXPONENT / self.weights[name].shape[1]
            self.weights[name].clip(-bound, bound, out=self.weights[name])

    @cached_property
    def _exponential(self) -> _Exponential:
        return _Exponential.fastest()

    def _predict(
        self,
        hidden: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
        gradient: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the target log probabilities and the gradient of ``hidden``. Tokens are batched by class."""
        num_classes = len(self.classes.class_frequency)
        sort_key = np.where(
            loss_mask, self.classes.class_of.take(targets), num_classes
        ).ravel()
        order = np.argsort(sort_key, kind="stable")
        class_offsets = np.searchsorted(
            sort_key, np.arange(num_classes + 1, dtype=sort_key.dtype), sorter=order
        ).tolist()
        rows = order[: class_offsets[-1]]
        log_probs = np.zeros(targets.shape)
        log_probs.ravel()[rows], grad_states = self._softmaxes(
            _flatten_windows(hidden), rows, targets.take(rows), class_offsets, gradient
        )
        if gradient is None:
            return log_probs, None
        inverse_order = np.full(len(order), len(rows))
        inverse_order[rows] = np.arange(len(rows))
        return log_probs, grad_states.take(inverse_order, axis=0).reshape(hidden.shape)

    def _softmaxes(
        self,
        hidden: np.ndarray,
        rows: np.ndarray,
        targets: np.ndarray,
        class_offsets: list[int],
        gradient: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probabilities of ``targets`` at ``rows``, which are grouped by class at ``class_offsets``.

        One matmul gives both softmaxes' logits for a block of tokens, and the block is fully processed while in
        the CPU cache. If ``gradient`` is given, also return the hidden-state gradients, padded with one zero row.
        """
        candidates, num_classes, (exp_fn, scale) = (
            self.classes.options,
            len(class_offsets) - 1,
            self._exponential,
        )
        # Append the log prior to each candidate as a bias term, paired with a constant feature of 1 in each state.
        vectors = np.empty(
            (len(candidates.log_prior), hidden.shape[1] + 1), hidden.dtype
        )
        np.concatenate(
            [self.weights["to_class"], self.weights["to_entry"]], out=vectors[:, :-1]
        )
        vectors[:, -1] = candidates.log_prior
        vectors = vectors.take(candidates.rows, axis=0)
        scaled_vectors = vectors * scale
        target_idx = candidates.place.take(targets)
        token_idx = np.arange(len(rows))
        numerators, denominators = np.empty((2, 2, len(rows)), hidden.dtype)
        if gradient is not None:
            grad_class = gradient["to_class"]
            grad_entry = gradient["to_entry"]
            grad_states = np.empty((len(rows) + 1, hidden.shape[1]), hidden.dtype)
            grad_states[-1] = 0
        for class_id, token_slice, candidate_slice in _blocks(
            class_offsets, candidates.lists
        ):
            states = hidden.take(rows[token_slice], axis=0)
            augmented_states = np.empty((vectors.shape[1], len(states)), hidden.dtype)
            augmented_states[:-1], augmented_states[-1] = states.T, 1
            scores = scaled_vectors[candidate_slice] @ augmented_states
            sums = np.matmul(
                candidates.levels[:, candidate_slice],
                exp_fn(scores, out=scores),
                out=denominators[:, token_slice],
            )
            flat_indices = (
                target_idx[token_slice] * len(states) + token_idx[: len(states)]
            )
            numerators[0, token_slice], numerators[1, token_slice] = scores[
                class_id
            ], scores.take(flat_indices)
            if gradient is not None:
                scores[class_id] -= sums[0]
                scores.ravel()[flat_indices] = numerators[1, token_slice] - sums[1]
                scores[:num_classes] /= sums[0]
                scores[num_classes:] /= sums[1]
                grad_vectors = scores @ states
                grad_class += grad_vectors[:num_classes]
                grad_entry[
                    self.classes.bounds[class_id] : self.classes.bounds[class_id + 1]
                ] += grad_vectors[num_classes:]
                np.matmul(
                    scores.T,
                    vectors[candidate_slice, :-1],
                    out=grad_states[token_slice],
                )

        probs = np.divide(numerators, denominators, dtype=np.float64)
        return np.log(probs[0] * probs[1]) + self.classes.log_share.take(targets), (
            None if gradient is None else grad_states
        )


def _blocks(
    class_offsets: list[int], candidate_slices: list[slice]
) -> Iterator[tuple[int, slice, slice]]:
    """Yield (class id, token slice, candidate slice) blocks, each sized for one matrix multiplication."""
    for class_id, ((class_start, class_end), candidate_slice) in enumerate(
        zip(pairwise(class_offsets), candidate_slices)
    ):
        block_size = max(
            LOGITS_PER_PRODUCT // (candidate_slice.stop - candidate_slice.start), 1
        )
        for start in range(class_start, class_end, block_size):
            yield class_id, slice(
                start, min(start + block_size, class_end)
            ), candidate_slice


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(-1, windows.shape[-1])


def _relative_positions(num_queries: int, context: int) -> np.ndarray:
    """Return query position minus key position for the last ``num_queries`` positions of a window."""
    return np.arange(context - num_queries, context)[:, None] - np.arange(context)
