"""Vectorized SentencePiece segmentation using a single suffix array over a batch of words.

Instead of walking a trie character by character, each piece is binary-searched in the suffix array,
where its occurrences form a contiguous range. Each occurrence is a lattice edge between two positions.
Edges are sorted by their end offset within the word so that all words can be processed in lockstep.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from debutcast.llm.batches import dictionary_encode, sizes_to_offsets, concat_ranges
from debutcast.llm.piece_vocabulary import NO_PIECE, SEPARATOR, UNKNOWN, PieceVocabulary

# Maximum number of piece-pair compatibility results cached per task.
PAIR_CACHE_SIZE = 1 << 18

# Vectorize while more than this many words remain. A scalar loop is faster for the few longest words.
STRAGGLER_THRESHOLD = 8


class Segmenter:
    """Finds the lattice path for a model: the Viterbi path for unigram, or the merge result for BPE."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        vocab_size = len(vocabulary.pieces)
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(
            lambda pair: vocabulary.may_follow(*divmod(pair, vocab_size))
        )

    def segment(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment each word ``symbols[offsets[i]:offsets[i + 1]]``; return ordered piece ids and start offsets."""
        vocabulary = self._vocabulary
        text = np.insert(symbols, offsets[1:], SEPARATOR)
        depth = concat_ranges(0, np.diff(offsets) + 1)
        backpointers = np.full(len(text), NO_PIECE)
        best_scores = np.where(depth == 0, 0.0, -np.inf)
        stops, pieces, step_offsets = self._sorted_edges(text, depth)
        n_steps = np.count_nonzero(np.bincount(depth) > STRAGGLER_THRESHOLD)
        for lo, hi in pairwise(step_offsets[1 : n_steps + 1].tolist()):
            self._relax_step(stops[lo:hi], pieces[lo:hi], backpointers, best_scores)
        self._relax_in_turn(
            stops[step_offsets[n_steps] :],
            pieces[step_offsets[n_steps] :],
            backpointers,
            best_scores,
        )

        is_on_path = np.zeros(len(text), dtype=bool)
        positions = np.flatnonzero(text == SEPARATOR)
        while len(positions := positions[depth[positions] > 0]):
            is_on_path[positions] = True
            positions = positions - vocabulary.lengths[backpointers[positions]]
        pieces = backpointers[is_on_path]
        return pieces, sizes_to_offsets(vocabulary.lengths[pieces])[:-1]

    def _relax_step(
        self,
        stops: np.ndarray,
        pieces: np.ndarray,
        backpointers: np.ndarray,
        best_scores: np.ndarray,
    ) -> None:
        """Relax a batch of edges, updating ``backpointers`` in place. All start positions must be finalized."""
        vocabulary = self._vocabulary
        starts = stops - vocabulary.lengths[pieces]
        if vocabulary.is_bpe:
            pairs, pair_indices = dictionary_encode(
                backpointers[starts] * len(vocabulary.pieces) + pieces
            )
            is_selected = np.fromiter(
                map(self._may_follow, pairs.to_numpy().tolist()), bool, len(pairs)
            )[pair_indices]
        else:
            scores = best_scores[starts] + vocabulary.scores[pieces]
            np.maximum.at(best_scores, stops, scores)
            is_selected = scores == best_scores[stops]
        backpointers[stops[is_selected]] = pieces[is_selected]

    def _relax_in_turn(
        self,
        stops: np.ndarray,
        pieces: np.ndarray,
        backpointers: np.ndarray,
        best_scores: np.ndarray,
    ) -> None:
        """Relax edges sequentially. Unlike in ``_relax_step``, an edge may start where an earlier one ends."""
        vocabulary = self._vocabulary
        vocab_size = len(self._vocabulary.pieces)
        backpointers = backpointers.data
        best_scores = best_scores.data
        for start, stop, piece in zip(
            (stops - vocabulary.lengths[pieces]).data, stops.data, pieces.data
        ):
            if vocabulary.is_bpe:
                if self._may_follow(backpointers[start] * vocab_size + piece):
                    backpointers[stop] = piece
            elif (
                score := best_scores[start] + vocabulary.scores[piece]
            ) >= best_scores[stop]:
                backpointers[stop], best_scores[stop] = piece, score

    def _sorted_edges(
        self, text: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return edge ends and piece ids sorted by end depth (offset in the word), and each depth's start index."""
        vocabulary = self._vocabulary
        suffixes = suffix_array(text, vocabulary.spellings.shape[1]).astype(np.int32)
        lo, hi = occurrence_ranges(text, suffixes, vocabulary.spellings)
        unk_positions = np.flatnonzero(text == UNKNOWN).astype(np.int32)
        ids = np.append(vocabulary.matchable, vocabulary.unknown_id).astype(np.int32)
        pieces = np.repeat(ids, np.append(hi - lo, len(unk_positions)))
        stops = (
            np.append(suffixes[concat_ranges(lo, hi - lo)], unk_positions)
            + vocabulary.lengths[pieces]
        )

        end_depths = depth.astype(np.min_scalar_type(depth.max()))[stops]
        order = np.argsort(end_depths, kind="stable")
        return stops[order], pieces[order], sizes_to_offsets(np.bincount(end_depths))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` symbols of each suffix."""
    rank, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if rank.max() >= 2**31:
            unique_ranks, indices = dictionary_encode(rank)
            rank = np.argsort(np.argsort(unique_ranks.to_numpy()))[indices]
        next_rank = rank * (rank.max() + 1)
        next_rank[:-prefix_length] += rank[prefix_length:]
        rank, prefix_length = next_rank, 2 * prefix_length
    return np.argsort(rank)


def occurrence_ranges(
    text: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of ``suffixes`` that start with each zero-padded row of ``patterns``."""
    width = patterns.shape[1]
    windows = sliding_window_view(np.pad(text, (0, width)), width)

    def binary_search(bounds: np.ndarray, compare: np.ufunc) -> np.ndarray:
        # Viewing rows of 32-bit symbols as strings makes them compare lexicographically.
        bounds, count = bounds.view(f"U{width}").ravel(), np.zeros(
            len(bounds), np.int64
        )
        for bit in reversed(range(len(suffixes).bit_length())):
            probe = np.minimum(count + (1 << bit), len(suffixes))
            count = np.where(
                compare(windows[suffixes[probe - 1]].view(f"U{width}").ravel(), bounds),
                probe,
                count,
            )
        return count

    return binary_search(patterns, np.less), binary_search(
        np.where(patterns > 0, patterns, text.max()), np.less_equal
    )
