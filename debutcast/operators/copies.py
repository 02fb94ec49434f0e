"""Deduplication of identical vectors or texts, which would make a search quadratic in the number of duplicates.

Both sides of a search drop excess duplicates before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from debutcast.functions.key_filter import bloom_semi_join, bloom_anti_join
from debutcast.operators.joins import lookup
from debutcast.session import materialize, run_concurrently


def first_copies(
    candidates: DataFrame, k: int, content_col: str, *within: str
) -> DataFrame:
    """Keep the first ``k`` duplicates in each group; ties break on the smaller id, so no others can reach a top ``k``."""
    window = Window.partitionBy(xxhash64(content_col), content_col, *within).orderBy(
        "candidate_id"
    )
    return (
        candidates.withColumn("copy", row_number().over(window))
        .filter(col("copy") <= k)
        .drop("copy")
    )


def limit_materialized_duplicates(
    candidates: DataFrame, k: int, content_col: str, *within: str
) -> DataFrame:
    """Apply ``first_copies`` to materialized candidates, shuffling and rewriting only those with over ``k`` duplicates."""
    hashed = candidates.withColumn("_content", xxhash64(content_col))
    frequent_hashes = materialize(
        hashed.groupBy("_content").count().filter(col("count") > k).drop("count")
    )
    capped_duplicates = materialize(
        first_copies(bloom_semi_join(hashed, frequent_hashes), k, content_col, *within)
    )
    return (
        bloom_anti_join(hashed, frequent_hashes)
        .unionByName(capped_duplicates)
        .drop("_content")
    )


def search_deduplicated(
    search_fn: Callable[[DataFrame, DataFrame], DataFrame],
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    content_col: str,
    is_stored: bool = False,
) -> DataFrame:
    """Run a top-``k`` search on ``content_col``, reusing one result for all duplicate queries.

    Set ``is_stored`` when the candidates are cheap to re-read, to avoid materializing a full copy.
    """

    def deduplicate_candidates() -> DataFrame:
        if is_stored:
            return limit_materialized_duplicates(candidates, k, content_col)
        return materialize(first_copies(candidates, k, content_col))

    distinct_queries = queries.groupBy(content_col).agg(
        F.min("query_id").alias("query_id")
    )
    canonical_queries, deduped_candidates = run_concurrently(
        queries.sparkSession,
        lambda: materialize(distinct_queries),
        deduplicate_candidates,
    )
    results = search_fn(canonical_queries, deduped_candidates).withColumnRenamed(
        "query_id", "leader"
    )
    query_mapping = lookup(
        queries, canonical_queries.withColumnRenamed("query_id", "leader"), content_col
    )
    return lookup(query_mapping.select("query_id", "leader"), results, "leader").drop(
        "leader"
    )
