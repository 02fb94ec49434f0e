"""Rank, median and lag operations that scale to groups of any size.

A window sorts an entire group in one task. These operators instead range-partition the rows
into roughly equal partitions (``_slice``) and apply the window within each. One summary row
per group and partition carries state from earlier partitions to later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lag,
    log2,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from debutcast.operators.joins import lookup
from debutcast.session import materialize


def with_previous_value(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``: the ``value_col`` of the preceding row in the same group, equivalent to ``lag``.

    ``key_cols`` must be non-null, and ``order_cols`` must uniquely identify rows within a group.
    """
    partitioned_df = _assign_range_partitions(df, [*key_cols, *order_cols])
    partition_window = Window.partitionBy("_slice", *key_cols).orderBy(*order_cols)
    # Only the last group in a partition can extend into a later partition.
    last_rows = partitioned_df.groupBy("_slice").agg(
        max_by(
            struct(*key_cols, col(value_col).alias("_carried")),
            struct(*key_cols, *order_cols),
        ).alias("_end")
    )
    boundary_rows = last_rows.select(
        "_slice", lag("_end").over(Window.orderBy("_slice")).alias("_end")
    )
    previous_value = when(
        row_number().over(partition_window) == 1, col("_carried")
    ).otherwise(lag(value_col).over(partition_window))
    # Safe to broadcast: ``boundary_rows`` has one row per shuffle partition.
    joined_df = partitioned_df.join(
        broadcast(boundary_rows.select("_slice", "_end.*")),
        ["_slice", *key_cols],
        "left",
    )
    return joined_df.select(*df.columns, previous_value.alias("previous"))


def value_positions(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count equal (``copies``), smaller (``below``) and all (``group_size``) values per group and distinct value.

    Rows with a null value are excluded; a null key is treated as a regular group.
    """
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(*key_cols, value_col)
        .agg(count("*").alias("copies"))
    )
    partitioned_df = _assign_range_partitions(value_counts, [*key_cols, value_col])
    partitioned_df = partitioned_df.withColumn("_group", struct("_slice", *key_cols))
    group_window = Window.partitionBy(*(f"_group.{name}" for name in key_cols))
    partition_offset = F.sum("_rows").over(group_window.orderBy("_group._slice")) - col(
        "_rows"
    )
    offsets = (
        partitioned_df.groupBy("_group")
        .agg(F.sum("copies").alias("_rows"))
        .select(
            "_group",
            partition_offset.alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    smaller_count = (
        col("_offset")
        + F.sum("copies").over(Window.partitionBy("_group").orderBy(value_col))
        - col("copies")
    )
    return partitioned_df.join(offsets, "_group").select(
        *key_cols, value_col, "copies", smaller_count.alias("below"), "group_size"
    )


def value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate over ``value_positions`` that returns the group's value at a zero-based ``position``."""
    contains_position = (col("below") <= position) & (
        position < col("below") + col("copies")
    )
    return F.max(when(contains_position, col(value_col)))


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a greater ``value_col``, so ties share a rank."""
    df = materialize(df)
    greater_count = col("group_size") - col("below") - col("copies")
    ranks = value_positions(df, [], value_col).select(
        value_col, (greater_count + 1).alias(rank_col)
    )
    return lookup(df, ranks, value_col, "left")


def order_statistics(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``count``, ``low``, ``high``, ``mean`` and exact ``median`` of ``value_col`` per group."""
    group_size = col("group_size")
    lower_median, upper_median = (
        value_at(value_col, floor(position)).cast("double")
        for position in ((group_size - 1) / 2, group_size / 2)
    )
    return (
        value_positions(df, key_cols, value_col)
        .groupBy(*key_cols)
        .agg(
            F.sum("copies").alias("count"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            (
                F.sum(col(value_col).cast("double") * col("copies")) / F.sum("copies")
            ).alias("mean"),
            ((lower_median + upper_median) / 2).alias("median"),
        )
    )


def filter_most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count_col``, which must be positive.

    To avoid sorting the rows, the cutoff is approximated from a log-scale histogram with eight buckets per doubling.
    """
    bucket_expr = floor(8 * log2(count_col))
    cumulative_count = 0
    for bucket, bucket_size in sorted(
        df.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        cumulative_count += bucket_size
        if cumulative_count > limit:
            return df.filter(bucket_expr > bucket)
    return df


def _assign_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add the range partition ID as ``_slice``, materialized so that all consumers see the same boundaries."""
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("_slice", spark_partition_id())
    )
