"""Score queries against candidates in bounded-size blocks within Spark tasks.

Tasks emit only each query's top matches, so the full cross product is never materialized or shuffled.
Queries are identified by ``query_id`` and candidates by ``candidate_id``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from debutcast.functions.measures import or_zero, total
from debutcast.operators.joins import lookup
from debutcast.session import materialize, get_shuffle_partitions, run_concurrently

# Number of scores that a task holds in memory at a time.
SCORES_PER_CHUNK = 1 << 21

# Minimum task size, as a fraction of a full block pair, when splitting a search to use idle cores.
MIN_TASK_FRACTION = 1 / 32

# Tasks per full block pair. Over-partitioning makes it less likely that two pairs hash to the same task.
TASKS_PER_BLOCK_PAIR = 4

# Maximum number of tasks. Beyond this, each task processes several block pairs sequentially.
MAX_TASKS = 100_000

# Maximum average replication factor per row for the shuffle strategy; above it, a sweep is used.
MAX_COPIES = 3

# Minimum number of candidate stripes (tasks) per query block in a sweep; also the target tasks per core.
STRIPES = 4

# A sweep task combines its buffered results after accumulating this many new rows.
MAX_BUFFERED_RESULTS = 1 << 18

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

# Reduces a kernel's results from several candidate blocks to a few rows per query.
CombineFn = Callable[[pa.Table], pa.Table]

# Given queries, returns a function that maps a candidate ``zone`` to a mask of the queries that must scan it.
PruningFn = Callable[[pa.Table], Callable[[int], np.ndarray]]


class _BlockGrid(NamedTuple):
    """Both inputs with ``query_blocks`` and ``candidate_blocks`` counts, and the mean replication factor (``copies``)."""

    queries: DataFrame
    candidates: DataFrame
    tasks: int | None
    copies: float


def compare_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    combine: CombineFn,
    schema: str,
    block_rows: int,
    within: Sequence[str] = (),
    reach: PruningFn | None = None,
    alike: Sequence[str] = (),
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Run ``kernel`` on each pair of query and candidate blocks that match on the ``within`` columns.

    Groups are counted first and hashed into blocks of about ``block_rows`` rows, so a skewed
    group is split into evenly sized tasks. Blocks are small but compute-heavy, so the task count is
    derived from the number of pairs rather than by adaptive query execution. Both inputs are read twice
    and should be materialized. Pass ``sizes`` to reuse the result of ``count_queries_and_candidates``.

    Shuffling a block once per pairing uses disk in proportion to the number of pairs. If replication exceeds
    ``MAX_COPIES``, or ``reach`` prunes the queries per ``zone``, a sweep (block nested loop join) is used instead.
    A sweep co-locates queries with equal ``alike`` values where possible, so the kernel can share work across them.
    """
    if reach:
        return _sweep_blocks(
            queries,
            candidates,
            kernel,
            combine,
            schema,
            block_rows,
            list(within),
            alike,
            sizes,
            reach,
        )
    if within:
        grid = _build_grouped_grid(queries, candidates, block_rows, list(within))
    else:
        grid = _build_global_grid(queries, candidates, block_rows, sizes)
    if grid.copies > MAX_COPIES:
        return _sweep_blocks(
            queries,
            candidates,
            kernel,
            combine,
            schema,
            block_rows,
            list(within),
            alike,
            sizes,
        )
    queries, candidates, num_tasks, _ = grid

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = (
            df.withColumn(
                f"{side}_block",
                pmod(xxhash64(f"{side}_id"), f"{side}_blocks").cast("int"),
            )
            .withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            .drop("query_blocks", "candidate_blocks")
        )
        # Prefix the columns to avoid ambiguous references when both sides of the cogroup share a source table.
        prefixed = replicated.toDF(*(f"{side}:{name}" for name in replicated.columns))
        key = [f"{side}:{name}" for name in (*within, "query_block", "candidate_block")]
        return (
            prefixed.repartition(num_tasks, *key) if num_tasks else prefixed
        ).groupBy(*key)

    def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({})
        return kernel(_strip_side_prefix(left), _strip_side_prefix(right))

    block_pairs = group_by_block_pair(queries, "query", "candidate").cogroup(
        group_by_block_pair(candidates, "candidate", "query")
    )
    return block_pairs.applyInArrow(apply_kernel, schema)


def count_queries_and_candidates(
    queries: DataFrame, candidates: DataFrame
) -> list[int]:
    """Count the queries and candidates concurrently."""
    return run_concurrently(queries.sparkSession, queries.count, candidates.count)


def top_k(pairs: DataFrame, k: int, score: Column) -> DataFrame:
    """Return each query's ``k`` highest-scoring pairs with their ``rank``, breaking ties by lowest candidate ID."""
    if k < 1:
        raise ValueError("the number of matches must be at least 1")
    rank_window = Window.partitionBy("query_id").orderBy(score.desc(), "candidate_id")
    return pairs.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def row_chunks(num_rows: int, num_candidates: int) -> Iterator[slice]:
    """Yield row slices whose scores against ``num_candidates`` candidates fit in one chunk."""
    chunk_size = max(1, SCORES_PER_CHUNK // num_candidates)
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def shortlist_columns(
    scores: np.ndarray, k: int, tolerance: float, min_scores: np.ndarray | float
) -> np.ndarray:
    """Return the columns where any row meets its minimum score and may be within ``tolerance`` of its top ``k``.

    Each row is split into segments. The k-th highest segment maximum is a lower bound on the row's
    k-th highest score, and takes a single pass to find.
    """
    segment_starts = np.arange(0, scores.shape[1], max(1, scores.shape[1] // (8 * k)))
    segment_maxima = np.sort(
        np.maximum.reduceat(scores, segment_starts, axis=1), axis=1
    )
    thresholds = np.maximum(
        segment_maxima[:, -min(k, len(segment_starts))] - tolerance, min_scores
    ).astype(scores.dtype)
    return np.flatnonzero((scores >= thresholds[:, None]).any(axis=0))


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` highest finite scores, breaking ties by lowest column.

    Modifies ``scores`` in place, setting the selected entries to ``-inf``.
    """
    all_rows = np.arange(len(scores))
    row_indices = [all_rows[:0]]
    col_indices = [all_rows[:0]]
    for _ in range(min(k, scores.shape[1])):
        best_cols = scores.argmax(axis=1)
        is_finite = np.isfinite(scores[all_rows, best_cols])
        scores[all_rows, best_cols] = -np.inf
        row_indices.append(all_rows[is_finite])
        col_indices.append(best_cols[is_finite])
    return np.concatenate(row_indices), np.concatenate(col_indices)


def top_k_pairs(pairs: pa.Table, k: int, scores: np.ndarray) -> pa.Table:
    """Select the same pairs as ``top_k`` from an Arrow table. Requires a numeric ``query_id``, as in a sweep."""
    sort_keys = [
        ("query_id", "ascending"),
        ("merit", "descending"),
        ("candidate_id", "ascending"),
    ]
    ranked = pairs.take(
        pc.sort_indices(pairs.append_column("merit", pa.array(scores)), sort_keys)
    )
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def build_pair_table(
    queries: pa.Table,
    candidates: pa.Table,
    chunks: list[tuple[np.ndarray, ...]],
    *names: str,
) -> pa.Table:
    """Build a kernel's result table from chunks of (query indices, candidate indices, one array per name)."""
    query_indices, candidate_indices, *values = map(np.concatenate, zip(*chunks))
    ids = {
        "query_id": queries["query_id"].take(query_indices),
        "candidate_id": candidates["candidate_id"].take(candidate_indices),
    }
    return pa.table({**ids, **dict(zip(names, values))})


def _strip_side_prefix(block: pa.Table) -> pa.Table:
    return block.rename_columns([name.partition(":")[2] for name in block.column_names])


def _build_global_grid(
    queries: DataFrame,
    candidates: DataFrame,
    block_rows: int,
    sizes: Sequence[int] | None,
) -> _BlockGrid:
    """Build the block grid that compares every query with every candidate."""
    num_queries, num_candidates = sizes or count_queries_and_candidates(
        queries, candidates
    )
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(
        num_cores, num_queries * num_candidates / (MIN_TASK_FRACTION * block_rows**2)
    )
    num_query_blocks = num_queries // block_rows + 1
    num_candidate_blocks = max(
        num_candidates // block_rows + 1,
        math.ceil(target_parallelism / num_query_blocks),
    )
    grid_cols = {
        "query_blocks": lit(num_query_blocks),
        "candidate_blocks": lit(num_candidate_blocks),
    }
    num_tasks = min(
        TASKS_PER_BLOCK_PAIR * (num_query_blocks * num_candidate_blocks - 1) + 1,
        MAX_TASKS,
    )
    replication_factor = (
        num_queries * num_candidate_blocks + num_candidates * num_query_blocks
    ) / max(num_queries + num_candidates, 1)
    return _BlockGrid(
        queries.withColumns(grid_cols),
        candidates.withColumns(grid_cols),
        num_tasks,
        replication_factor,
    )


def _build_grouped_grid(
    queries: DataFrame, candidates: DataFrame, block_rows: int, within: list[str]
) -> _BlockGrid:
    """Build a block grid per group present in both inputs; ``tasks`` is None if the session's shuffle partitions suffice."""

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(within).agg((F.count("*") / block_rows).alias(name))

    group_sizes = materialize(
        count_blocks(queries, "query_blocks").join(
            count_blocks(candidates, "candidate_blocks"), within
        )
    )
    query_blocks = col("query_blocks")
    candidate_blocks = col("candidate_blocks")
    replication_expr = try_divide(
        F.sum(
            query_blocks * ceil(candidate_blocks)
            + candidate_blocks * ceil(query_blocks)
        ),
        F.sum(query_blocks + candidate_blocks),
    )
    num_block_pairs, replication_factor = group_sizes.agg(
        total(query_blocks * candidate_blocks), or_zero(replication_expr)
    ).first()
    num_tasks = min(math.ceil(TASKS_PER_BLOCK_PAIR * num_block_pairs), MAX_TASKS)
    grids = group_sizes.withColumns(
        {name: ceil(name).cast("int") for name in ("query_blocks", "candidate_blocks")}
    )
    has_enough_partitions = num_tasks <= get_shuffle_partitions(queries.sparkSession)
    sides = lookup(queries, grids, within), lookup(candidates, grids, within)
    return _BlockGrid(
        *sides, None if has_enough_partitions else num_tasks, replication_factor
    )


def _sweep_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    combine: CombineFn,
    schema: str,
    block_rows: int,
    within: list[str],
    alike: Sequence[str],
    sizes: Sequence[int] | None,
    reach: PruningFn | None = None,
) -> DataFrame:
    """Compare blocks without replication: each task holds one query block and scans a stripe of materialized candidates."""
    spark = queries.sparkSession
    candidate_key_cols = [*within, "zone"] if reach else within
    if within:
        queries, candidates, sizes = (
            queries.dropna(subset=within),
            candidates.dropna(subset=within),
            None,
        )
    num_query_blocks, num_candidate_blocks = (
        math.ceil(count / block_rows)
        for count in sizes or count_queries_and_candidates(queries, candidates)
    )
    if not num_query_blocks or not num_candidate_blocks:
        return spark.createDataFrame([], schema)

    def score_query_block(
        query_block: pa.Table, candidate_blocks: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        indexed = query_block.drop_columns("query_id").append_column(
            "query_id", pa.array(np.arange(query_block.num_rows))
        )
        query_groups = dict(_iter_groups(indexed, within))
        zone_filters = {
            key: reach(query_rows) for key, query_rows in query_groups.items() if reach
        }
        for candidate_key, candidate_rows in chain.from_iterable(
            _iter_groups(block, candidate_key_cols) for block in candidate_blocks
        ):
            if (key := candidate_key[: len(within)]) in query_groups:
                query_rows = (
                    query_groups[key].filter(zone_filters[key](candidate_key[-1]))
                    if reach
                    else query_groups[key]
                )
                if query_rows.num_rows:
                    yield kernel(query_rows, candidate_rows)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in batch.to_struct_array())
        for _, block_pairs in groupby(pairs, lambda pair: pair["number"].as_py()):
            first_pair = next(block_pairs)
            query_block = _deserialize_block(first_pair["queries"])
            candidate_blocks = (
                _deserialize_block(pair["candidates"])
                for pair in chain([first_pair], block_pairs)
            )
            for result in _combine_results(
                score_query_block(query_block, candidate_blocks), combine
            ):
                yield from result.set_column(
                    0, "query_id", query_block["query_id"].take(result["query_id"])
                ).to_batches()

    num_stripes = max(
        STRIPES,
        math.ceil(STRIPES * spark.sparkContext.defaultParallelism / num_query_blocks),
    )
    serialized_candidates = materialize(
        _serialize_blocks(
            candidates,
            num_candidate_blocks,
            [*candidate_key_cols, xxhash64("candidate_id")],
            "candidates",
        )
    )
    serialized_queries = _serialize_blocks(
        queries,
        num_query_blocks,
        [*within, *map(xxhash64, alike), xxhash64("query_id")],
        "queries",
    )
    serialized_queries = serialized_queries.withColumn("number", spark_partition_id())
    return (
        serialized_candidates.coalesce(num_stripes)
        .crossJoin(serialized_queries.hint("shuffle_replicate_nl"))
        .mapInArrow(process_partition, schema)
    )


def _serialize_blocks(
    df: DataFrame,
    num_blocks: int,
    partition_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Range-partition rows into ``num_blocks`` blocks, each serialized as one binary value so Spark keeps it intact."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block[0].schema) as writer:
                writer.write_batch(pa.concat_batches(block))
            yield pa.record_batch({output_col: [sink.getvalue().to_pybytes()]})

    return df.repartitionByRange(num_blocks, *partition_cols).mapInArrow(
        serialize_partition, f"{output_col} binary"
    )


def _deserialize_block(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_py()).read_all()


def _iter_groups(block: pa.Table, key: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Group a block by the ``key`` columns and yield each group's key values and rows."""
    if not key:
        yield (), block
        return
    indexed = block.select(key).append_column(
        "_row", pa.array(np.arange(block.num_rows))
    )
    groups = indexed.group_by(key, use_threads=False).aggregate([("_row", "list")])
    for group_key, row_indices in zip(
        groups.select(key).to_pylist(), groups["_row_list"]
    ):
        yield tuple(group_key.values()), block.take(row_indices.values)


def _combine_results(
    results: Iterator[pa.Table], combine: CombineFn
) -> Iterator[pa.Table]:
    """Combine results incrementally to bound memory use. Yield one table, or nothing if there are no rows."""
    buffer, new_row_count = [], 0
    for result in results:
        if result.num_rows:
            buffer.append(result)
            new_row_count += result.num_rows
        if new_row_count >= MAX_BUFFERED_RESULTS:
            buffer = [combine(pa.concat_tables(buffer))]
            new_row_count = 0
    if buffer:
        yield combine(pa.concat_tables(buffer))
