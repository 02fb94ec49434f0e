"""Skew-resistant joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from debutcast.session import materialize, get_shuffle_partitions

# Fraction of rows sampled to detect skewed keys. Sampling only affects how the work is
# partitioned, never which rows are returned.
SAMPLED_SHARE = 1 / 256

# Minimum row count for a key to be worth handling separately as a skewed key.
FREQUENT_ROWS = 100_000

# Target rows per task. Limits memory use, since each chained aggregation keeps its own hash table.
ROWS_PER_TASK = 400_000

# Target number of right-side rows per key and salt bucket in a salted join.
SHARD_ROWS = 2048


def lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Equivalent to ``rows.join(table, key, how)``. Adaptive query execution (AQE) broadcasts the
    table if it is small at runtime, and otherwise splits skewed keys across tasks. However,
    AQE only splits a join whose shuffles are not reused, and a plain join shares them with
    an upstream or downstream aggregation on the same key. A null-safe join condition hashes
    differently from any grouping key, so this join can always be split.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    key_aliases = {name: f"_lookup_{name}" for name in key_cols}
    lookup_df = table.dropna(subset=key_cols).withColumnsRenamed(key_aliases)
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup_df, join_condition, how).drop(*key_aliases.values())


def with_group_aggregates(
    rows: DataFrame, key: str | Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row with a non-null key.

    A window would process each group in a single task. Aggregating map-side first and
    joining the results back scales to groups of any size.
    """
    return lookup(rows, rows.groupBy(key).agg(*aggregates), key)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, right_id: str
) -> DataFrame:
    """Inner join on a ``key`` that may be skewed on both sides.

    AQE detects skew from input bytes, so it misses the row explosion of a many-to-many key.
    Right rows with a skewed key are therefore salted by a hash of ``right_id``, and the
    matching left rows are replicated for every salt value.
    """
    num_shards = (
        ceil(F.count("*") / SAMPLED_SHARE / SHARD_ROWS).cast("int").alias("_shards")
    )
    skewed_keys = materialize(
        _sample_keys(right, key).groupBy(key).agg(num_shards).filter(col("_shards") > 1)
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_shard_counts = lookup(rows, skewed_keys, key, "left").fillna(
            {"_shards": 1}
        )
        return with_shard_counts.withColumn("_shard", salt).drop("_shards")

    left_salt = explode(sequence(lit(0), col("_shards") - 1))
    right_salt = pmod(xxhash64(right_id), "_shards").cast("int")
    return (
        add_salt(left, left_salt)
        .join(add_salt(right, right_salt), [key, "_shard"])
        .drop("_shard")
    )


def size_aware_join(
    left: DataFrame, right: DataFrame, key: str, size: int, how: str = "inner"
) -> DataFrame:
    """Join about ``size`` total rows, few per key, repartitioning if the session has too few shuffle partitions."""
    if size > ROWS_PER_TASK * get_shuffle_partitions(left.sparkSession):
        left = _repartition_by_size(left, size, key)
        right = _repartition_by_size(right, size, key)
    return left.join(right, key, how)


def summarize_by_key(
    rows: DataFrame,
    key: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    row_id: str | None = None,
) -> DataFrame:
    """Apply ``summarize``, a chain of aggregations and joins whose keys all include ``key``, with a single shuffle.

    Repartitioning by the key once covers the whole chain, but would send a skewed key to one task.
    Skewed keys use Spark's default plan instead, with a partial aggregation and a shuffle per grouping.
    If the chain first groups by ``row_id``, partial aggregation barely reduces the data, so those
    rows are repartitioned by that ID, unless the ID is itself skewed.

    The partition count is derived from the row count. AQE sizes partitions by compressed bytes and never
    exceeds the session's shuffle partitions, so relying on it would let task memory grow with the table.
    """
    row_count = rows.count()
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK), get_shuffle_partitions(rows.sparkSession)
    )
    skewed_key_counts = _find_skewed_values(rows, xxhash64(*key), num_partitions)
    if not skewed_key_counts:
        return summarize(_repartition_by_size(rows, row_count, *key))
    is_skewed = xxhash64(*key).isin(list(skewed_key_counts))
    skewed_df = rows.filter(is_skewed)
    skewed_row_count = sum(skewed_key_counts.values())
    if (
        row_id
        and skewed_row_count > ROWS_PER_TASK
        and not _find_skewed_values(skewed_df, xxhash64(row_id), num_partitions)
    ):
        skewed_df = _repartition_by_size(skewed_df, skewed_row_count, row_id)
    return summarize(
        _repartition_by_size(rows.filter(~is_skewed), row_count, *key)
    ).unionByName(summarize(skewed_df))


def _repartition_by_size(rows: DataFrame, size: float, *key: str) -> DataFrame:
    """Repartition about ``size`` rows by ``key``, targeting ``ROWS_PER_TASK`` rows per partition."""
    num_partitions = math.ceil(size / ROWS_PER_TASK)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(num_partitions, parallelism), *key)
        if num_partitions > 1
        else rows.repartition(*key)
    )


def _find_skewed_values(
    rows: DataFrame, value_expr: Column, num_partitions: int
) -> dict[int, float]:
    """Return estimated row counts for values that would fill more than half of an average partition.

    At most ``2 * num_partitions`` values are returned.
    """
    max_values = 2 * num_partitions
    sample = _sample_keys(rows, value_expr.alias("value"))
    counts = sample.rollup("value").agg(
        F.count("*").alias("rows"), grouping("value").alias("is_total")
    )
    candidates = counts.filter(col("rows") >= FREQUENT_ROWS * SAMPLED_SHARE)
    top_counts = (
        candidates.orderBy(desc("is_total"), desc("rows"))
        .limit(max_values + 1)
        .collect()
    )
    return {
        value: count / SAMPLED_SHARE
        for value, count, _ in top_counts[1:]
        if count * max_values > top_counts[0]["rows"]
    }


def _sample_keys(rows: DataFrame, key: Column | str) -> DataFrame:
    return rows.select(key).sample(SAMPLED_SHARE, seed=0)
