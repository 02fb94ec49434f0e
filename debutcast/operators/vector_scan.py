"""Exact blockwise cosine similarity search within groups of vectors.

Both sides need a ``vector`` column of finite, nonzero vectors of the same dimension. Blocks are
multiplied in float32 to prune nearly all pairs; the rest are rescored in float64.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from debutcast.functions.vectors import to_normalized_matrix
from debutcast.operators.blocks import (
    PruningFn,
    top_k_indices,
    top_k_pairs,
    compare_blocks,
    shortlist_columns,
    build_pair_table,
    row_chunks,
    top_k,
)

# Number of vectors per side that a task holds in memory at a time.
BLOCK_ROWS = 32_768

# Candidate batch size for counting. A query skips a batch if no candidate in it reaches the query's threshold.
STRETCH_ROWS = 2048

# Sentinel threshold below any possible cosine.
NO_THRESHOLD = -2.0

# Given a query block and a candidate block, returns a function from a slice of query rows to the
# bonus added to each pair's cosine. A bonus of -inf excludes the pair.
BonusFn = Callable[[pa.Table, pa.Table], Callable[[slice], np.ndarray]]


def nearest_within(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    within: Sequence[str] = (),
    bonus: BonusFn | None = None,
    decimals: int | None = None,
    reach: PruningFn | None = None,
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates within its group: ids, ``score``, ``bonus`` and ``rank``.

    ``score`` is the cosine similarity. Pairs are ranked by score, rounded to ``decimals`` if given, plus
    bonus. If queries have a ``floor`` column, candidates that rank below that threshold may be dropped.
    With ``reach``, a query scans only the candidates in its reachable ``zone``s.
    ``sizes`` is the result of ``count_queries_and_candidates``, if already known.
    """

    def kernel(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.sort_by("candidate_id")
        left = to_normalized_matrix(query_block["vector"])
        right = to_normalized_matrix(candidate_block["vector"])
        left_f32 = left.astype(np.float32)
        right_f32 = right.T.astype(np.float32)
        tolerance = _float32_tolerance(left) + (
            0 if decimals is None else 10.0**-decimals
        )
        thresholds = _get_score_thresholds(query_block) - tolerance
        compute_bonuses = bonus(query_block, candidate_block) if bonus else None

        chunk_results = []
        for chunk in row_chunks(len(left), len(right)):
            approx_scores = left_f32[chunk] @ right_f32
            if compute_bonuses:
                bonuses = compute_bonuses(chunk)
                approx_scores += bonuses
            shortlist = shortlist_columns(
                approx_scores, k, tolerance, thresholds[chunk]
            )
            bonuses = (
                bonuses[:, shortlist]
                if compute_bonuses
                else np.zeros((len(approx_scores), len(shortlist)))
            )
            cosines = _tie_preserving_dot_products(left[chunk], right[shortlist])
            ranking_scores = (
                cosines if decimals is None else cosines.round(decimals)
            ) + bonuses
            ranking_scores[ranking_scores < thresholds[chunk, None]] = -np.inf
            rows, columns = top_k_indices(ranking_scores, k)
            # Rescore the top pairs individually so that identical vectors also tie across blocks.
            scores = (left[chunk][rows] * right[shortlist[columns]]).sum(axis=1)
            chunk_results.append(
                (
                    rows + chunk.start,
                    shortlist[columns],
                    scores,
                    bonuses[rows, columns].astype(np.float64),
                )
            )
        return build_pair_table(
            query_block, candidate_block, chunk_results, "score", "bonus"
        )

    def combine(pairs: pa.Table) -> pa.Table:
        scores = pairs["score"].to_numpy()
        bonuses = pairs["bonus"].to_numpy()
        return top_k_pairs(
            pairs, k, (scores if decimals is None else scores.round(decimals)) + bonuses
        )

    schema = "query_id string, candidate_id string, score double, bonus double"
    partial_top_k = compare_blocks(
        queries,
        candidates,
        kernel,
        combine,
        schema,
        BLOCK_ROWS,
        within,
        reach,
        sizes=sizes,
    )
    score = col("score") if decimals is None else F.round("score", decimals)
    return top_k(partial_top_k, k, score + col("bonus"))


def count_above_floor(
    queries: DataFrame,
    candidates: DataFrame,
    within: Sequence[str] = (),
    reach: PruningFn | None = None,
) -> DataFrame:
    """Return the count (``closer``) of candidates above each query's cosine ``floor``, omitting zeros.

    Within a block, queries with the same vector share their cosines, even if their thresholds differ.
    """

    def kernel(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        left, left_inverse = _deduplicate_rows(
            to_normalized_matrix(query_block["vector"])
        )
        right, right_inverse = _deduplicate_rows(
            to_normalized_matrix(candidate_block["vector"])
        )
        thresholds = _get_score_thresholds(query_block)
        right_counts = np.bincount(right_inverse)
        batches = (
            slice(start, start + STRETCH_ROWS)
            for start in range(0, len(right), STRETCH_ROWS)
        )
        closer_counts = sum(
            _count_above_thresholds(
                left, left_inverse, thresholds, right[batch], right_counts[batch]
            )
            for batch in batches
        )
        return pa.table(
            {"query_id": query_block["query_id"], "closer": closer_counts}
        ).filter(closer_counts > 0)

    def combine(counts: pa.Table) -> pa.Table:
        sums = counts.group_by("query_id", use_threads=False).aggregate(
            [("closer", "sum")]
        )
        return pa.table({"query_id": sums["query_id"], "closer": sums["closer_sum"]})

    schema = (
        f"query_id {queries.schema['query_id'].dataType.simpleString()}, closer bigint"
    )
    counts = compare_blocks(
        queries,
        candidates,
        kernel,
        combine,
        schema,
        BLOCK_ROWS,
        within,
        reach,
        ["vector"],
    )
    return counts.groupBy("query_id").agg(F.sum("closer").alias("closer"))


def _count_above_thresholds(
    left: np.ndarray,
    left_inverse: np.ndarray,
    thresholds: np.ndarray,
    right: np.ndarray,
    right_counts: np.ndarray,
) -> np.ndarray:
    """For each row of ``left[left_inverse]``, sum ``right_counts`` where the dot product exceeds its threshold."""
    left_f32 = left.astype(np.float32)
    right_f32 = right.T.astype(np.float32)
    tolerance = _float32_tolerance(left)
    query_order = np.argsort(left_inverse)
    duplicate_idx = np.flatnonzero(right_counts > 1)

    closer_counts = np.zeros(len(thresholds), dtype=np.int64)
    for chunk in row_chunks(len(thresholds), len(right)):
        query_idx = query_order[chunk]
        vector_idx, chunk_inverse = np.unique(
            left_inverse[query_idx], return_inverse=True
        )
        approx_scores = left_f32[vector_idx] @ right_f32
        may_match = (
            approx_scores.max(axis=1)[chunk_inverse] > thresholds[query_idx] - tolerance
        )
        query_idx, approx_scores = (
            query_idx[may_match],
            approx_scores[chunk_inverse[may_match]],
        )
        chunk_thresholds = thresholds[query_idx]
        is_above, maybe_above = (
            approx_scores > (chunk_thresholds + margin).astype(np.float32)[:, None]
            for margin in (tolerance, -tolerance)
        )
        rows, columns = np.divmod(np.flatnonzero(maybe_above ^ is_above), len(right))
        is_above[rows, columns] = (
            left[left_inverse[query_idx[rows]]] * right[columns]
        ).sum(axis=1) > chunk_thresholds[rows]
        duplicate_counts = is_above[:, duplicate_idx] @ (
            right_counts[duplicate_idx] - 1
        )
        closer_counts[query_idx] = (
            np.fromiter(map(np.count_nonzero, is_above), np.int64) + duplicate_counts
        )
    return closer_counts


def _get_score_thresholds(queries: pa.Table) -> np.ndarray:
    return (
        queries["floor"].to_numpy()
        if "floor" in queries.column_names
        else np.full(queries.num_rows, NO_THRESHOLD)
    )


def _float32_tolerance(vectors: np.ndarray) -> float:
    """Return a tolerance of over twice the worst-case float32 error in a dot product of two unit vectors."""
    return 2 * (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)


def _tie_preserving_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all dot products. Matmul rounding depends on position, so duplicate ``right`` rows share one result."""
    unique_rows, inverse = _deduplicate_rows(right)
    return (left @ unique_rows.T)[:, inverse]


def _deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and the inverse indices that map each input row to its unique row."""
    row_bytes = matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()
    _, first_idx, inverse = np.unique(row_bytes, return_index=True, return_inverse=True)
    return matrix[first_idx], inverse
