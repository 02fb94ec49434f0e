"""Exact top-k search by cosine similarity of TF-IDF vectors.

Joining descriptions on their terms would pair any two that share a common word. Instead,
terms are sorted from rare to frequent, and each carries its suffix norm (``tail``): the norm of
the vector from that term on. Two texts whose rarest shared term is t score at most the product of
their suffix norms at t (Cauchy-Schwarz; compare Anastasiu and Karypis, "L2AP", ICDE 2014). A few seed
candidates give each query a score threshold (``floor``), and only postings that can reach it are joined.

A query with too many such postings joins only those of its rare terms. Any other candidate shares
only frequent terms with it, and scores at most the product of their frequent-term norms. Candidates
are bucketed into bands by that norm, and only the bands that can reach the threshold are scanned.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from debutcast.functions.sparse_vectors import (
    PACKED_TYPE,
    make_block_dot,
    pack_vectors,
    sparse_dot,
)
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
from debutcast.operators.copies import search_deduplicated
from debutcast.operators.joins import lookup
from debutcast.operators.term_vectors import Vocabulary, WeightedTerms, term_statistics
from debutcast.session import materialize, materialize_all, run_concurrently

# Scores that are equal when rounded to this many decimals count as ties.
DECIMALS = 9

# Below this many pairs, a full scan is faster than joining the postings.
PAIRS_WORTH_AN_INDEX = 15 * 10**8

# Joining one posting costs about as much as scanning this many pairs.
SCANNED_PER_JOINED_PAIR = 1000

# Joined pairs use disk and scanned pairs do not, so a query with more postings than this is always scanned.
MAX_POSTINGS = 512

# Score thresholds are seeded from the query's rarest terms (those with at least this suffix norm),
# using the highest-weighted postings of each.
SEED_TAIL = 0.75
SEED_POSTINGS = 8

# A lower threshold prunes too few postings, so frequent terms with a smaller suffix norm are not indexed.
MIN_SCORE_THRESHOLD = 0.5

# Approximate maximum document frequency of a rare term, and the number of frequent-term norm bands.
RARE_POSTINGS = 128
BANDS = 32

# Suffix norms are quantized to this many levels between 0 and 1, with this tolerance for rounding error.
TAIL_LEVELS = 64
TAIL_TOLERANCE = 1e-4

# Number of texts per side that a scan task holds in memory at a time.
BLOCK_ROWS = 8192


def find_nearest_texts(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates with positive cosine similarity: ids, ``score`` and ``rank``.

    Each side needs its id column and ``description``. Term weights are fitted on the candidates.
    """
    statistics = term_statistics(candidates)
    vocabulary, num_queries, num_candidates = run_concurrently(
        queries.sparkSession,
        lambda: Vocabulary.of(materialize(statistics)),
        queries.count,
        candidates.count,
    )

    def vectorize(*sides: DataFrame) -> list[DataFrame]:
        rare_idf = math.log((num_candidates + 1) / (RARE_POSTINGS + 1))
        id_columns = ("query_id", "candidate_id")
        return materialize_all(
            *(_vectors(vocabulary, *side, rare_idf) for side in zip(sides, id_columns))
        )

    def search_postings(*sides: DataFrame) -> DataFrame:
        return _pruned_search(*vectorize(*sides), k, vocabulary.common)

    if num_queries * num_candidates < PAIRS_WORTH_AN_INDEX:
        return _top_k_matches(
            _scan(*vectorize(queries, candidates), k, vocabulary.common), k
        )
    return search_deduplicated(search_postings, queries, candidates, k, "description")


def _vectors(
    vocabulary: Vocabulary, products: DataFrame, id_column: str, rare_idf: float
) -> DataFrame:
    """Compute each product's packed ``vector``, ``rarest`` terms and frequent-term norm (``frequent``).

    That norm and the terms' suffix norms are upper bounds.
    """
    common = vocabulary.common

    def to_record_batch(batch: WeightedTerms) -> pa.RecordBatch:
        # Equally frequent terms stay in alphabetical order, so term order is consistent across products.
        frequent_first = np.lexsort((batch.idf, batch.counted.row))
        order = frequent_first[batch.weight[frequent_first] > 0]
        row = batch.counted.row[order]
        term = batch.term_id[order]
        weight = batch.weight[order]
        offsets = np.searchsorted(row, np.arange(len(batch.ids) + 1))
        cumulative_squares = np.append(0, np.cumsum(weight**2))
        suffix_norm = (
            np.sqrt(cumulative_squares[1:] - cumulative_squares[offsets[row]])
            + TAIL_TOLERANCE
        )

        is_rare = batch.idf[order] >= rare_idf
        frequent_norm = np.sqrt(
            np.bincount(row, weight**2 * ~is_rare, len(batch.ids))
        ) * (1 + TAIL_TOLERANCE)
        prefix_idx = np.flatnonzero((suffix_norm >= MIN_SCORE_THRESHOLD) | is_rare)
        fields = {
            "term": term,
            "weight": weight,
            "tail": suffix_norm,
            "is_rare": is_rare,
        }
        entries = pa.StructArray.from_arrays(
            [values[prefix_idx] for values in fields.values()], list(fields)
        )
        rarest = pa.ListArray.from_arrays(
            np.searchsorted(prefix_idx, offsets).astype(np.int32), entries
        )
        common_idx = batch.counted.numbers_among(common.value["term"])[order]
        num_common_terms = common.value.num_rows
        feature_idx = np.where(common_idx >= 0, common_idx, num_common_terms + term)
        vector = pack_vectors(
            offsets,
            feature_idx,
            batch.counted.count[order],
            batch.idf[order],
            num_common_terms,
        )
        return pa.record_batch(
            {
                id_column: batch.ids,
                "vector": vector,
                "rarest": rarest,
                "frequent": frequent_norm,
            }
        )

    entry_type = "struct<term: bigint, weight: double, tail: double, is_rare: boolean>"
    schema = f"{id_column} string, vector {PACKED_TYPE}, rarest array<{entry_type}>, frequent double"
    return vocabulary.map_weights(products, id_column, to_record_batch, schema)


def _pruned_search(
    queries: DataFrame, candidates: DataFrame, k: int, common: Broadcast[pa.Table]
) -> DataFrame:
    thresholds = materialize(
        _estimate_score_thresholds(queries, candidates, k, common).filter(
            col("floor") >= MIN_SCORE_THRESHOLD
        )
    )
    max_postings = min(candidates.count() // SCANNED_PER_JOINED_PAIR, MAX_POSTINGS)
    pairs, over_limit_ids = _generate_candidate_pairs(
        queries, candidates, thresholds, max_postings
    )
    fallback_queries = materialize(
        queries.join(
            thresholds.join(over_limit_ids, "query_id", "left_anti"),
            "query_id",
            "left_anti",
        )
    )
    pairs = pairs.unionByName(_find_rare_term_pairs(fallback_queries, candidates))
    index_matches = materialize(
        _top_k_matches(_score_pairs(pairs, queries, candidates, common), k)
    )
    scan_matches = _banded_scan(
        fallback_queries.join(
            _kth_score_threshold(index_matches, k), "query_id", "left"
        ),
        candidates,
        k,
        common,
    )
    return _top_k_matches(
        index_matches.drop("rank").unionByName(
            scan_matches.join(index_matches, ["query_id", "candidate_id"], "left_anti")
        ),
        k,
    )


def _find_rare_term_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the query-candidate pairs that share a rare term."""
    postings = _entries(candidates).filter("is_rare").select("term", "candidate_id")
    return (
        lookup(_entries(queries).filter("is_rare"), postings, "term")
        .select("query_id", "candidate_id")
        .distinct()
    )


def _banded_scan(
    queries: DataFrame, candidates: DataFrame, k: int, common: Broadcast[pa.Table]
) -> DataFrame:
    """Return each query's top pairs from the bands where frequent terms alone can reach its ``floor``, if set."""

    def make_band_filter(block: pa.Table) -> Callable[[int], np.ndarray]:
        min_bands = block["lowest"].to_numpy()
        return lambda band: min_bands <= band

    min_band = greatest(ceil(try_divide("floor", "frequent") * BANDS), lit(1))
    eligible_queries = queries.filter((col("frequent") > 0) & (min_band <= BANDS))
    eligible_queries = materialize(
        eligible_queries.select("query_id", "vector", min_band.alias("lowest"))
    )
    candidate_band = least(ceil(col("frequent") * BANDS), lit(BANDS))
    return _scan(
        eligible_queries,
        candidates.withColumn("zone", candidate_band),
        k,
        common,
        make_band_filter,
    )


def _entries(vectors: DataFrame) -> DataFrame:
    return vectors.select("*", inline("rarest")).drop("vector", "rarest")


def _kth_score_threshold(ranked: DataFrame, k: int) -> DataFrame:
    """Return a threshold (``floor``) just below the ``k``-th best score, for each query with ``k`` matches."""
    return ranked.filter(col("rank") == k).select(
        "query_id", (col("score") - 2 * 10.0**-DECIMALS).alias("floor")
    )


def _estimate_score_thresholds(
    queries: DataFrame, candidates: DataFrame, k: int, common: Broadcast[pa.Table]
) -> DataFrame:
    """Return a lower bound on the ``k``-th best score, for queries whose rarest terms match ``k`` candidates."""
    is_seed = col("tail") >= SEED_TAIL
    weight_window = Window.partitionBy("term").orderBy(desc("weight"), "candidate_id")
    top_postings = (
        _entries(candidates)
        .filter(is_seed)
        .withColumn("place", row_number().over(weight_window))
        .filter(col("place") <= max(k, SEED_POSTINGS))
        .select("term", "candidate_id")
    )
    seeds = lookup(_entries(queries).filter(is_seed), top_postings, "term")
    pairs = seeds.select("query_id", "candidate_id").distinct()
    return _kth_score_threshold(
        _top_k_matches(_score_pairs(pairs, queries, candidates, common), k), k
    )


def _generate_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, thresholds: DataFrame, max_postings: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs that can reach their query's threshold, and the ids of the skipped queries.

    A query that would join more than ``max_postings`` postings is skipped and falls back to a scan.
    """
    join_keys = ["term", "level"]
    min_level = ceil(col("floor") / col("tail") * TAIL_LEVELS)
    probes = (
        _entries(queries.join(thresholds, "query_id"))
        .filter(col("tail") >= col("floor"))
        .select(
            "query_id",
            "term",
            explode(sequence(min_level, lit(TAIL_LEVELS))).alias("level"),
        )
    )
    level = least(ceil(col("tail") * TAIL_LEVELS), lit(TAIL_LEVELS))
    postings = _entries(candidates).select("candidate_id", "term", level.alias("level"))

    hits = materialize(lookup(probes, postings.groupBy(join_keys).count(), join_keys))
    over_limit_ids = (
        hits.groupBy("query_id")
        .agg(F.sum("count").alias("load"))
        .filter(col("load") > max_postings)
        .drop("load")
    )
    eligible_probes = materialize(
        lookup(hits, over_limit_ids, "query_id", "left_anti").drop("count")
    )
    return (
        lookup(eligible_probes, postings, join_keys)
        .select("query_id", "candidate_id")
        .distinct(),
        over_limit_ids,
    )


def _score_pairs(
    pairs: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    common: Broadcast[pa.Table],
) -> DataFrame:
    pairs = lookup(
        pairs,
        candidates.select("candidate_id", col("vector").alias("theirs")),
        "candidate_id",
    )
    pairs = lookup(pairs, queries.select("query_id", "vector"), "query_id")
    return pairs.select(
        "query_id",
        "candidate_id",
        sparse_dot("vector", "theirs", common).alias("score"),
    )


def _top_k_matches(pairs: DataFrame, k: int) -> DataFrame:
    is_match = col("score") > 0
    return top_k(pairs, k, when(is_match, F.round("score", DECIMALS))).filter(is_match)


def _scan(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    common: Broadcast[pa.Table],
    reach: PruningFn | None = None,
) -> DataFrame:
    def kernel(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_block = candidate_block.sort_by("candidate_id")
        score_chunk = make_block_dot(
            query_block["vector"], candidate_block["vector"], common.value
        )
        chunk_results = []
        for chunk in row_chunks(query_block.num_rows, candidate_block.num_rows):
            scores = score_chunk(chunk)
            shortlist = shortlist_columns(
                scores, k, 2 * 10.0**-DECIMALS, np.finfo(float).tiny
            )
            scores = scores[:, shortlist]
            rows, columns = top_k_indices(
                np.where(scores > 0, scores.round(DECIMALS), -np.inf), k
            )
            chunk_results.append(
                (rows + chunk.start, shortlist[columns], scores[rows, columns])
            )
        return build_pair_table(query_block, candidate_block, chunk_results, "score")

    def combine(pairs: pa.Table) -> pa.Table:
        return top_k_pairs(pairs, k, pairs["score"].to_numpy().round(DECIMALS))

    schema = "query_id string, candidate_id string, score double"
    sides = (side.drop("rarest", "frequent") for side in (queries, candidates))
    return compare_blocks(*sides, kernel, combine, schema, BLOCK_ROWS, reach=reach)
