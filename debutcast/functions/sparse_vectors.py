"""Binary-packed sparse term vectors and their cosine similarity, computed on executors.

Spark copies array columns element by element on every shuffle and transfer to Python, but copies
binary values whole. Packing therefore makes joins and scans of term vectors several times cheaper.
The IDFs of common terms are broadcast, so a common term and its count take only four bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# When multiplying two blocks, terms shared by at least this fraction of vector pairs use dense
# columns, up to DENSE_TERMS of them. The remaining terms use posting lists.
DENSE_THRESHOLD = 1 / 500
DENSE_TERMS = 768

PACKED_TYPE = "struct<short: binary, full: binary>"

# A short entry stores the term id in this many low bits and the count in the remaining bits.
_TERM_BITS = 18
_SHORT_ENTRY_DTYPE = np.dtype("<u4")
_FULL_ENTRY_DTYPE = np.dtype([("term", "<i8"), ("weight", "<f8")])


class _SparseEntries(NamedTuple):
    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def pack_vectors(
    offsets: np.ndarray,
    term_ids: np.ndarray,
    counts: np.ndarray,
    idfs: np.ndarray,
    num_common_terms: int,
) -> pa.Array:
    """Pack the terms between each pair of consecutive offsets into one vector.

    A term id below ``num_common_terms`` is the term's row index in the common terms table.
    """

    def serialize_entries(entries: np.ndarray, indices: np.ndarray) -> pa.Array:
        bounds = np.searchsorted(indices, offsets)
        return pa.array(
            [entries[start:end].tobytes() for start, end in zip(bounds, bounds[1:])],
            pa.binary(),
        )

    is_short = (term_ids < min(num_common_terms, 1 << _TERM_BITS)) & (
        counts < 1 << (32 - _TERM_BITS)
    )
    short_idx = np.flatnonzero(is_short)
    full_idx = np.flatnonzero(~is_short)
    short_entries = (counts[short_idx] << _TERM_BITS | term_ids[short_idx]).astype(
        _SHORT_ENTRY_DTYPE
    )
    full_entries = np.empty(len(full_idx), _FULL_ENTRY_DTYPE)
    full_entries["term"], full_entries["weight"] = (
        term_ids[full_idx],
        counts[full_idx] * idfs[full_idx],
    )
    return pa.StructArray.from_arrays(
        [
            serialize_entries(short_entries, short_idx),
            serialize_entries(full_entries, full_idx),
        ],
        ["short", "full"],
    )


def sparse_dot(
    left: Column | str, right: Column | str, common_terms: Broadcast[pa.Table]
) -> Column:
    """Return the dot product of two packed vectors after L2 normalization. ``common_terms`` supplies ``idf``."""

    @arrow_udf("double")
    def dot_udf(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        lhs, rhs, num_terms = _unpack_vectors(
            left_vectors, right_vectors, common_terms.value
        )
        flat_indices = (
            entries.row * num_terms + entries.term for entries in (lhs, rhs)
        )
        _, left_idx, right_idx = np.intersect1d(
            *flat_indices, assume_unique=True, return_indices=True
        )
        return pa.array(
            np.bincount(
                lhs.row[left_idx],
                lhs.weight[left_idx] * rhs.weight[right_idx],
                len(left_vectors),
            ),
            pa.float64(),
        )

    return dot_udf(left, right)


def make_block_dot(
    left_vectors: pa.ChunkedArray,
    right_vectors: pa.ChunkedArray,
    common_terms: pa.Table,
) -> Callable[[slice], np.ndarray]:
    """Build a function that computes dot products between a slice of the left vectors and all right vectors."""
    lhs, rhs, num_terms = _unpack_vectors(left_vectors, right_vectors, common_terms)
    posting_counts = np.bincount(rhs.term, minlength=num_terms)
    pair_fractions = (
        np.bincount(lhs.term)
        * posting_counts
        / (len(left_vectors) * len(right_vectors))
    )
    dense_terms = np.argsort(-pair_fractions)[
        : min(DENSE_TERMS, np.count_nonzero(pair_fractions >= DENSE_THRESHOLD))
    ]
    term_to_column = np.full(num_terms, -1)
    term_to_column[dense_terms] = np.arange(len(dense_terms))

    def to_dense(entries: _SparseEntries, num_rows: int) -> np.ndarray:
        matrix = np.zeros((num_rows, len(dense_terms)))
        is_dense = term_to_column[entries.term] >= 0
        matrix[entries.row[is_dense], term_to_column[entries.term[is_dense]]] = (
            entries.weight[is_dense]
        )
        return matrix

    left_dense = to_dense(lhs, len(left_vectors))
    right_dense = to_dense(rhs, len(right_vectors))
    postings = np.argsort(rhs.term)
    posting_offsets = posting_counts.cumsum() - posting_counts
    sparse_idx = np.flatnonzero(term_to_column[lhs.term] < 0)

    def compute_dot_products(row_slice: slice) -> np.ndarray:
        products = left_dense[row_slice] @ right_dense.T
        entry_idx = sparse_idx[
            slice(
                *np.searchsorted(lhs.row[sparse_idx], [row_slice.start, row_slice.stop])
            )
        ]
        # Long texts can share many rare terms, so process their postings in chunks to limit memory use.
        for chunk in np.array_split(
            entry_idx, posting_counts[lhs.term[entry_idx]].sum() // products.size + 1
        ):
            starts = posting_offsets[lhs.term[chunk]]
            lengths = posting_counts[lhs.term[chunk]]
            left_idx = np.repeat(chunk, lengths)
            right_idx = postings[
                np.repeat(starts - lengths.cumsum() + lengths, lengths)
                + np.arange(lengths.sum())
            ]
            flat_indices = (lhs.row[left_idx] - row_slice.start) * len(
                right_vectors
            ) + rhs.row[right_idx]
            np.add.at(
                products.ravel(),
                flat_indices,
                lhs.weight[left_idx] * rhs.weight[right_idx],
            )
        return products

    return compute_dot_products


def _unpack_vectors(
    left_vectors: pa.Array | pa.ChunkedArray,
    right_vectors: pa.Array | pa.ChunkedArray,
    common_terms: pa.Table,
) -> tuple[_SparseEntries, _SparseEntries, int]:
    """Return both sides' normalized entries for terms present on the left, reindexed from 0, and the term count."""

    def read_field(
        vectors: pa.Array | pa.ChunkedArray, name: str, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        values = pc.struct_field(vectors, name)
        rows = np.repeat(
            np.arange(len(values)),
            pc.binary_length(values).to_numpy() // dtype.itemsize,
        )
        return rows, np.frombuffer(b"".join(values.to_pylist()), dtype)

    def unpack(vectors: pa.Array | pa.ChunkedArray) -> _SparseEntries:
        short_rows, short_entries = read_field(vectors, "short", _SHORT_ENTRY_DTYPE)
        full_rows, full_entries = read_field(vectors, "full", _FULL_ENTRY_DTYPE)
        counts, term_ids = np.divmod(short_entries, 1 << _TERM_BITS)
        rows = np.append(short_rows, full_rows)
        tfidf = np.append(counts * idfs[term_ids], full_entries["weight"])
        weights = tfidf / np.sqrt(np.bincount(rows, tfidf * tfidf))[rows]
        order = np.argsort(rows, kind="stable")
        return _SparseEntries(
            rows[order],
            np.append(term_ids, full_entries["term"])[order],
            weights[order],
        )

    def reindex_terms(entries: _SparseEntries) -> _SparseEntries:
        term_ids = pc.index_in(entries.term, left_terms).fill_null(-1).to_numpy()
        is_known = term_ids >= 0
        return _SparseEntries(
            entries.row[is_known], term_ids[is_known], entries.weight[is_known]
        )

    idfs = common_terms["idf"].to_numpy()
    lhs = unpack(left_vectors)
    rhs = unpack(right_vectors)
    left_terms = pc.unique(lhs.term)
    return reindex_terms(lhs), reindex_terms(rhs), len(left_terms)
