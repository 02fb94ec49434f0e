"""Sparse document-term matrices for processing batches of text in numpy on executors.

Tokenizing here costs no more than transferring tokens from the JVM would. Tasks therefore
receive the raw descriptions, and tokens are never stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Counting terms needs many times the text size in memory, so tasks process about this many bytes per batch.
TEXT_BYTES_PER_BATCH = 1 << 19

_SEPARATORS_TO_SPACES = bytes(
    byte if chr(byte) in ascii_lowercase + digits else ord(" ") for byte in range(256)
)


class TermCounts(NamedTuple):
    """Sparse term counts with one entry per distinct (text, term) pair, sorted by text and term.

    ``terms`` is the batch's sorted vocabulary. Each entry has a ``row`` (text index), a ``term``
    (vocabulary index) and a ``count``. ``offsets`` gives the start of each text's entries.
    """

    terms: pa.Array
    offsets: np.ndarray
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def per_text(self, values: np.ndarray | pa.Array) -> pa.Array:
        """Group per-entry values into one list per text."""
        return pa.ListArray.from_arrays(self.offsets, values)

    def numbers_among(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each entry's term in ``vocabulary``, or -1 if it is missing."""
        return pc.index_in(self.terms, vocabulary).fill_null(-1).to_numpy()[self.term]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries about every ``TEXT_BYTES_PER_BATCH`` of ``description``, preserving order."""
    for batch in batches:
        sizes = pc.binary_length(batch["description"]).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            sizes.cumsum() // TEXT_BYTES_PER_BATCH,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)


def count_terms(texts: pa.Array) -> TermCounts:
    """Count the terms in each text, using the same tokenization as ``functions.text.tokens``."""
    normalized = [
        (text or "").lower().encode().translate(_SEPARATORS_TO_SPACES)
        for text in texts.to_pylist()
    ]
    token_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    is_token = pc.not_equal(token_lists.flatten(), "")
    tokens = token_lists.flatten().filter(is_token)
    rows = pc.list_parent_indices(token_lists).filter(is_token)

    terms = pc.unique(tokens).sort()
    flat_indices, count = np.unique(
        rows.to_numpy() * len(terms) + pc.index_in(tokens, terms).to_numpy(),
        return_counts=True,
    )
    row, term = np.divmod(flat_indices, len(terms))
    return TermCounts(
        terms,
        np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32),
        row,
        term,
        count,
    )
