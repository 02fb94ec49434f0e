"""Helpers for keying and filtering documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from debutcast.session import materialize


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Build a non-null composite key from ``doc_id`` and a hash of the text."""
    return struct(
        col("doc_id").cast("bigint").alias("id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, max_rows: int, condition: Column) -> DataFrame:
    """Sample at most ``max_rows`` rows matching ``condition`` by content hash, independent of partitioning."""
    row_hash = xxhash64(*df.columns)
    sampled_df = df.filter(
        condition & (pmod(row_hash, lit(df.count() + 1)) < 2 * max_rows)
    )
    return sampled_df.distinct().orderBy(row_hash).limit(max_rows)


def filter_by_verdicts(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Return one row of ``docs_df`` for each ``key`` that any row of ``verdicts_df`` marks as ``kept``.

    Only rejected or duplicated keys are joined. They are materialized first so that Spark can broadcast
    them if small enough, avoiding a shuffle of the text. Ties within a key are broken by the other columns.
    """
    key_stats_df = verdicts_df.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_keys_df = materialize(
        key_stats_df.filter(~col("kept") | (col("rows") > 1)).drop("rows")
    )
    key_col = unique_column_name(docs_df, "key")
    row_number_col = unique_column_name(docs_df, "place")
    keyed_df = docs_df.withColumn(key_col, document_key())
    result_df = keyed_df.join(
        flagged_keys_df.select(col("key").alias(key_col)), key_col, "left_anti"
    )

    duplicate_keys_df = flagged_keys_df.filter("kept").select(col("key").alias(key_col))
    if not duplicate_keys_df.isEmpty():
        window = Window.partitionBy(key_col).orderBy(
            xxhash64(struct("*").cast("string"))
        )
        ranked_df = keyed_df.join(duplicate_keys_df, key_col, "left_semi").withColumn(
            row_number_col, row_number().over(window)
        )
        result_df = result_df.union(
            ranked_df.filter(col(row_number_col) == 1).drop(row_number_col)
        )
    return result_df.drop(key_col)
