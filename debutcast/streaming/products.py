"""Streaming jobs for catalog edits and newly submitted products."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sort_array

from debutcast.functions.text import has_tokens, token_set
from debutcast.operators.analog_search import (
    SUBCATEGORY,
    prepare_candidates,
    prepare_queries,
    find_nearest_in_subcategory,
    stored_catalog_index,
    select_valid_vectors,
)
from debutcast.operators.changes import get_latest_records, merge_edits
from debutcast.operators.matches import MATCH_ID_COL, QUERY_ID_COL
from debutcast.sources.schemas import BIGINT, EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse
from debutcast.streaming.running import run_available_now, foreach_batch_writer


def stream_catalog_index_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each product's search terms in ``catalog_search_index`` in sync with catalog edits."""
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    index_table = outputs.table("catalog_search_index", ["product_id"])
    applied_edits_table = outputs.table(
        "catalog_search_index_applied_edits", ["product_id"]
    )
    if not index_table.exists():
        catalog_df = inputs.read_spread("product_catalog").withColumn(
            "edit_id", lit(None).cast(BIGINT)
        )
        index_table.overwrite(_build_index_entries(catalog_df))

    edits_df = inputs.stream("catalog_edits", files_per_batch).select(
        "product_id", "edited_at", "edit_id", "is_delete", "title", "description"
    )
    writer = foreach_batch_writer(
        edits_df,
        lambda batch_df: merge_edits(
            index_table, applied_edits_table, batch_df, _build_index_entries
        ),
    )
    run_available_now(outputs, catalog_search_index=writer)
    return index_table.read()


def stream_new_product_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    matches: int = 3,
    recall: float = 1.0,
    dimensions: int = EMBEDDING_DIMENSIONS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match submitted products within their subcategory and upsert the results into ``submitted_blend_ratios``.

    The upsert is keyed by product, so a replayed batch or a resubmitted product
    replaces its earlier matches instead of duplicating them. The search is exact unless a ``recall``
    below 1 trades some true matches for speed. Batches that need an index share one persisted index.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    vectors_df = select_valid_vectors(inputs.read("product_embeddings"), dimensions)
    target_table = outputs.table("submitted_blend_ratios", [QUERY_ID_COL])
    candidates_df = prepare_candidates(
        inputs.read("product_catalog"), vectors_df, *SUBCATEGORY
    )
    get_index = cache(
        partial(
            stored_catalog_index,
            inputs,
            outputs,
            matches,
            dimensions,
            within=SUBCATEGORY,
        )
    )

    def upsert_matches(batch_df: DataFrame) -> None:
        products = get_latest_records(batch_df, ["new_product_id"], SUBCATEGORY)
        matches_df = find_nearest_in_subcategory(
            prepare_queries(products, vectors_df, *SUBCATEGORY),
            candidates_df,
            matches,
            recall,
            get_index,
        )
        target_table.merge(
            matches_df,
            touched=products.withColumnRenamed("new_product_id", QUERY_ID_COL),
        )

    submitted_df = inputs.stream("new_products", files_per_batch).select(
        "new_product_id", *SUBCATEGORY
    )
    run_available_now(
        outputs,
        submitted_blend_ratios=foreach_batch_writer(submitted_df, upsert_matches),
    )
    if target_table.exists():
        return target_table.read()
    return spark.createDataFrame(
        [],
        f"{QUERY_ID_COL} string, {MATCH_ID_COL} string, match_score double, blend_ratio double",
    )


def _build_index_entries(products: DataFrame) -> DataFrame:
    terms = sort_array(token_set("description")).alias("terms")
    indexable_df = products.filter(has_tokens("description"))
    return indexable_df.select(
        "product_id", "title", terms, col("edit_id").alias("last_edit_id")
    )
