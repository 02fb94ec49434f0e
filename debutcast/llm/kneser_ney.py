"""A character-level interpolated Kneser-Ney model (Chen and Goodman, 1999), stored in sorted hash arrays.

N-grams are the rows of a code point matrix. The last character of each row is the prediction target.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from debutcast.llm.rolling import mix_bits

# The lowest order backs off to a uniform distribution over all code points.
UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)


class SortedHashes(NamedTuple):
    """A lookup table from hashes, sorted in ascending order, to values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing keys."""
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class _NgramTables(NamedTuple):
    """The ``discounted`` probability of each n-gram and the backoff weight (``left_over``) of each context."""

    discounted: SortedHashes
    left_over: SortedHashes


@dataclass(frozen=True)
class KneserNey:
    """A language model with lookup tables for each n-gram order, starting from unigrams."""

    orders: list[_NgramTables]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Build a model from the counts of one or more distinct n-grams. Lower orders use continuation counts."""
        orders = []
        while ngrams.shape[1]:
            num_singletons = np.count_nonzero(counts == 1)
            num_doubletons = np.count_nonzero(counts == 2)
            discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            context_hashes, context_ids = np.unique(
                hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            hashes = hash_ngrams(ngrams)
            discounted = (counts - discount) / totals[context_ids]
            backoff_weights = discount * np.bincount(context_ids) / totals
            sort_order = np.argsort(hashes)
            orders.append(
                _NgramTables(
                    SortedHashes(
                        hashes[sort_order], discounted[sort_order].astype(np.float32)
                    ),
                    SortedHashes(context_hashes, backoff_weights.astype(np.float32)),
                )
            )
            _, first_idx, counts = np.unique(
                hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(orders[::-1])

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), UNIFORM_PROBABILITY)
        for order, tables in enumerate(self.orders, 1):
            probability *= tables.left_over.get(hash_ngrams(ngrams[:, -order:-1]), 1.0)
            probability += tables.discounted.get(hash_ngrams(ngrams[:, -order:]), 0.0)
        return probability


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        mix_bits(hashes)
        hashes += column
    return mix_bits(hashes)
