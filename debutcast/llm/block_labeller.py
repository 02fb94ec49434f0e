"""A bidirectional LSTM that labels each block of a page as article content or boilerplate.

Each block is embedded from its tag path tokens, hashed words, length and link density.
See Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence
labeling model" (2020).
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from debutcast.llm.batches import (
    dictionary_encode,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    split_words,
)
from debutcast.llm.html_blocks import Block
from debutcast.llm.optimizer import Adam, Weights
from debutcast.llm.page_examples import LabelledPage

# Dimensions of the block embedding, the slice of it that words contribute to, and each direction's hidden state.
WIDTH, WORD_WIDTH, STATE = 24, 8, 16

# Number of hash buckets for words, and maximum vocabulary size for path tokens.
WORD_BUCKETS, PATH_TOKENS = 1 << 15, 2048

BATCH_PAGES, LEARNING_RATE = 32, 0.03


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per block."""

    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray


class PageBatch(NamedTuple):
    """Block features for a batch of pages, with the packed sequence order for both LSTM directions.

    ``reading[0]`` indexes the first block of every page (longest page first), then the second, and so on.
    ``reading[1]`` does the same from the end of each page. ``steps`` holds the offsets of these time steps.
    """

    paths: SparseFeatures
    words: SparseFeatures
    figures: np.ndarray
    reading: np.ndarray
    steps: list[int]


@dataclass(frozen=True)
class BlockLabeller:
    """A block classifier defined by its path token vocabulary (``tokens``) and network ``weights``."""

    tokens: dict[str, int]
    weights: Weights

    @classmethod
    def fit(cls, examples: Sequence[LabelledPage], epochs: int) -> BlockLabeller:
        """Train on labelled pages, batched by similar length. Every page must have at least one block."""
        rng = np.random.default_rng(0)
        token_counts = Counter(
            token
            for page in examples
            for token in sorted({t for block, _ in page for t in _tokens(block)})
        )
        vocab = {
            token: token_id
            for token_id, (token, _) in enumerate(token_counts.most_common(PATH_TOKENS))
        }
        weights = Weights.of(
            paths=rng.normal(0, 0.05, (WIDTH, len(vocab))),
            words=np.zeros((WORD_WIDTH, WORD_BUCKETS)),
            figures=rng.normal(0, 0.3, (4, WIDTH)),
            to_gates=rng.normal(0, WIDTH**-0.5, (2, WIDTH, 4 * STATE)),
            recurrent=rng.normal(0, 0.5 * STATE**-0.5, (2, STATE, 4 * STATE)),
            gate_bias=np.zeros((2, 1, 4 * STATE)),
            verdict=rng.normal(0, STATE**-0.5, (2, STATE, 1)),
        )
        labeller = cls(vocab, weights)
        optimizer = Adam(weights)
        sorted_pages = sorted(examples, key=len)
        batches = [
            (
                labeller.features([[block for block, _ in page] for page in batch]),
                [label for _, label in chain(*batch)],
            )
            for batch in (
                sorted_pages[start : start + BATCH_PAGES]
                for start in range(0, len(examples), BATCH_PAGES)
            )
        ]
        batch_order = [
            batch_idx
            for _ in range(epochs)
            for batch_idx in rng.permutation(len(batches))
        ]
        for step, batch_idx in enumerate(batch_order):
            labeller.logits(*batches[batch_idx], optimizer.gradient)
            optimizer.step(LEARNING_RATE * (1 - step / len(batch_order)))
        return labeller

    def label(self, pages: Sequence[Sequence[Block]]) -> np.ndarray:
        """Predict whether each block is article content, returning one flat mask in page order."""
        return (
            self.logits(self.features(pages)) > 0
            if any(pages)
            else np.empty(0, dtype=bool)
        )

    def features(self, pages: Sequence[Sequence[Block]]) -> PageBatch:
        """Extract the model's input features for a batch of pages."""
        blocks = list(chain.from_iterable(pages))
        lengths = np.array([len(page) for page in pages])
        token_ids = [
            sorted(
                self.tokens[token] for token in _tokens(block) if token in self.tokens
            )
            for block in blocks
        ]
        columns = np.fromiter(chain.from_iterable(token_ids), np.int64)
        path_features = SparseFeatures(
            segment_ids(np.array([len(path) for path in token_ids])),
            columns,
            np.ones(len(columns)),
        )

        words = split_words(pc.utf8_lower(pa.array([block.text for block in blocks])))
        unique_words, word_ids = dictionary_encode(words.values)
        word_hashes = np.fromiter(
            map(
                zlib.crc32,
                unique_words.cast(pa.binary()).to_numpy(zero_copy_only=False),
            ),
            np.int64,
        )
        word_features = SparseFeatures(
            words.row,
            word_hashes[word_ids] % WORD_BUCKETS,
            1 / (2 + words.per_text[words.row]),
        )
        dense_features = [
            (1, block.linked, block.text[-1] in ".!?", 0) for block in blocks
        ]
        dense_features = np.array(dense_features, self.weights.flat.dtype)
        dense_features[:, -1] = np.log1p(np.minimum(words.per_text, 200)) / 2 - 1

        batch_sizes = len(pages) - np.cumsum(np.bincount(lengths))[:-1]
        page = np.argsort(-lengths)[concat_ranges(0, batch_sizes)]
        step = segment_ids(batch_sizes)
        offsets = sizes_to_offsets(lengths)
        packed_order = np.stack([offsets[page] + step, offsets[page + 1] - 1 - step])
        return PageBatch(
            path_features,
            word_features,
            dense_features,
            packed_order,
            sizes_to_offsets(batch_sizes).tolist(),
        )

    def logits(
        self,
        batch: PageBatch,
        labels: Sequence[bool] = (),
        gradient: Weights | None = None,
    ) -> np.ndarray:
        """Return each block's logit. Fill ``gradient``, if given, with the mean cross-entropy gradient for ``labels``."""
        weights = self.weights
        num_blocks = len(batch.figures)
        sparse_features = {"paths": batch.paths, "words": batch.words}
        embeddings = batch.figures @ weights["figures"]
        for name, features in sparse_features.items():
            for param_row, embedding_col in zip(weights[name], embeddings.T):
                embedding_col += np.bincount(
                    features.row,
                    param_row[features.column] * features.weight,
                    num_blocks,
                )
        inputs = np.tanh(embeddings, out=embeddings)[batch.reading]
        trace = _lstm_forward(
            inputs @ weights["to_gates"] + weights["gate_bias"],
            weights["recurrent"],
            batch.steps,
        )
        logits = np.bincount(
            batch.reading.ravel(), (trace.states @ weights["verdict"]).ravel()
        )

        if gradient is not None:
            grad_logits = ((_sigmoid(logits) - np.asarray(labels)) / num_blocks).astype(
                inputs.dtype
            )[batch.reading][..., None]
            gradient["verdict"][:] = trace.states.mT @ grad_logits
            grad_gates = _lstm_backward(
                trace,
                grad_logits * weights["verdict"].mT,
                weights["recurrent"],
                batch.steps,
            )
            gradient["to_gates"][:], gradient["recurrent"][:] = (
                inputs.mT @ grad_gates,
                trace.earlier_states.mT @ grad_gates,
            )
            gradient["gate_bias"][:] = grad_gates.sum(axis=1, keepdims=True)
            grad_embeddings = np.zeros_like(embeddings)
            for order, grad in zip(batch.reading, grad_gates @ weights["to_gates"].mT):
                grad_embeddings[order] += grad
            grad_embeddings *= 1 - embeddings * embeddings
            gradient["figures"][:] = batch.figures.T @ grad_embeddings
            for name, features in sparse_features.items():
                for param_row, grad in zip(gradient[name], grad_embeddings.T):
                    param_row[:] = np.bincount(
                        features.column,
                        grad[features.row] * features.weight,
                        len(param_row),
                    )
        return logits


class _LstmTrace(NamedTuple):
    """Activations per direction and block: input, forget and output ``gates``, candidates, and cell and hidden states."""

    gates: np.ndarray
    proposals: np.ndarray
    earlier_cells: np.ndarray
    squashed_cells: np.ndarray
    earlier_states: np.ndarray
    states: np.ndarray


def _lstm_forward(
    inputs: np.ndarray, recurrent_weights: np.ndarray, step_offsets: list[int]
) -> _LstmTrace:
    trace = _LstmTrace(
        *(
            np.empty((2, step_offsets[-1], size * STATE), inputs.dtype)
            for size in (3, 1, 1, 1, 1, 1)
        )
    )
    state = cell = np.zeros((2, step_offsets[1], STATE), inputs.dtype)
    for start, stop in pairwise(step_offsets):
        step = np.s_[:, start:stop]
        cell = trace.earlier_cells[step] = cell[:, : stop - start]
        state = trace.earlier_states[step] = state[:, : stop - start]
        preactivations = inputs[step] + state @ recurrent_weights
        gates = trace.gates[step] = _sigmoid(preactivations[..., :-STATE])
        candidate = trace.proposals[step] = np.tanh(preactivations[..., -STATE:])
        cell = gates[..., :STATE] * candidate + gates[..., STATE:-STATE] * cell
        cell_tanh = trace.squashed_cells[step] = np.tanh(cell)
        state = trace.states[step] = gates[..., -STATE:] * cell_tanh
    return trace


def _lstm_backward(
    trace: _LstmTrace,
    grad_states: np.ndarray,
    recurrent_weights: np.ndarray,
    step_offsets: list[int],
) -> np.ndarray:
    """Backpropagate hidden state gradients through time and return the gate pre-activation gradients."""
    input_gate, forget_gate, output_gate = np.split(trace.gates, 3, axis=2)
    dstate_dcell = output_gate * (1 - trace.squashed_cells**2)
    gate_partials = np.concatenate(
        [trace.proposals, trace.earlier_cells, trace.squashed_cells], axis=2
    )
    grad_gates = np.concatenate(
        [
            gate_partials * trace.gates * (1 - trace.gates),
            input_gate * (1 - trace.proposals**2),
        ],
        axis=2,
    )
    grad_state_next, grad_cell_next = np.zeros(
        (2, 2, step_offsets[1], STATE), grad_states.dtype
    )
    for stop, start in pairwise(reversed(step_offsets)):
        step = np.s_[:, start:stop]
        active = np.s_[:, : stop - start]
        grad_state = grad_states[step] + grad_state_next[active]
        grad_cell = grad_state * dstate_dcell[step] + grad_cell_next[active]
        grad_gates[step] *= np.concatenate(
            [grad_cell, grad_cell, grad_state, grad_cell], axis=2
        )
        grad_state_next[active], grad_cell_next[active] = (
            grad_gates[step] @ recurrent_weights.mT,
            grad_cell * forget_gate[step],
        )
    return grad_gates


def _tokens(block: Block) -> tuple[str, ...]:
    return f"={block.tag}", *block.path


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
