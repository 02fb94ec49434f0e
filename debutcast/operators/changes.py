"""Catalog change data capture (CDC), snapshot diffs, and merges into stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    max_by,
    struct,
    timestamp_diff,
    trim,
    when,
)

from debutcast.functions.measures import or_zero
from debutcast.functions.vectors import is_valid_vector
from debutcast.operators.joins import lookup
from debutcast.operators.matches import MATCH_ID_COL, QUERY_ID_COL
from debutcast.operators.ordering import with_previous_value
from debutcast.session import materialize
from debutcast.sources.schemas import CATALOG_COLUMNS
from debutcast.sources.tables import Table

# Edits are applied in this order, regardless of arrival time.
EDIT_ORDER = ("edited_at", "edit_id")


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``order_cols``, using map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("last")
    )
    return latest.select(*key_cols, "last.*").select(df.columns)


def split_into_time_batches(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split rows into ``num_batches`` equal time intervals, earliest first; null timestamps go in the first batch."""
    if num_batches < 1:
        raise ValueError("the number of batches must be at least 1")
    epoch_seconds = timestamp_diff(
        "SECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp_col
    )
    min_seconds, max_seconds = df.agg(
        or_zero(F.min(epoch_seconds)), or_zero(F.max(epoch_seconds))
    ).first()
    batch_index = or_zero(
        floor(
            (epoch_seconds - min_seconds)
            / (max_seconds - min_seconds + 1)
            * num_batches
        )
    )
    return (df.filter(batch_index == i) for i in range(num_batches))


def filter_newer_than_stored(
    table: Table, batch: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Return the batch's latest record for each key, unless the table already has that version or a newer one."""
    candidates = get_latest_records(batch, table.key, order_cols)
    if not table.exists():
        return candidates
    # A table loaded from files may contain duplicate keys.
    stored_versions = (
        table.read(only=candidates.select(table.key))
        .groupBy(table.key)
        .agg(F.max(struct(*order_cols)).alias("stored"))
    )
    is_newer = col("stored").isNull() | (struct(*order_cols) > col("stored"))
    return (
        candidates.join(stored_versions, table.key, "left")
        .filter(is_newer)
        .select(batch.columns)
    )


def merge_latest(table: Table, batch: DataFrame, order_cols: Sequence[str]) -> None:
    """Upsert the latest record for each key. Safe for out-of-order and replayed batches."""
    table.merge(filter_newer_than_stored(table, batch, order_cols))


def merge_edits(
    table: Table,
    applied_edits: Table,
    edits: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch of catalog edits into a table keyed by product.

    ``to_rows`` converts upserts to the table's schema. ``applied_edits`` tracks each product's
    latest edit, including deletes, so a late-arriving older edit cannot restore a deleted product.
    It is written second: if the job fails between the two writes, the batch is reapplied on replay.
    """
    latest_edits = materialize(
        filter_newer_than_stored(applied_edits, edits, EDIT_ORDER)
    )
    table.merge(to_rows(latest_edits.filter(~col("is_delete"))), touched=latest_edits)
    applied_edits.merge(latest_edits.select("product_id", *EDIT_ORDER))


def apply_edits_to_catalog(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the catalog with all edits applied. Each edit is a full row, so only the latest per product is needed."""
    latest_edits = get_latest_records(edits, ["product_id"], EDIT_ORDER)
    unedited_products = catalog.join(latest_edits, "product_id", "left_anti")
    return unedited_products.unionByName(
        latest_edits.filter(~col("is_delete")).select(catalog.columns)
    )


def diff_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the inserts, deletes and updates between two snapshots of a table."""
    before = old_snapshot.select(
        *key_cols, struct(*old_snapshot.columns).alias("before")
    )
    after = new_snapshot.select(*key_cols, struct(*old_snapshot.columns).alias("after"))
    return _row_images(before.join(after, list(key_cols), "full"))


def compute_net_changes(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Diff the catalog against the result of ``apply_edits_to_catalog``, comparing only edited products."""
    edited_products = catalog.join(
        edits.select("product_id").distinct(), "product_id", "left_semi"
    )
    upserts = get_latest_records(edits, ["product_id"], EDIT_ORDER).filter(
        ~col("is_delete")
    )
    return diff_snapshots(edited_products, upserts, ["product_id"])


def build_change_feed(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the before and after row images for every edit that changed the catalog."""
    row_image = struct(*CATALOG_COLUMNS)
    edit_images = (
        edits.drop("received_at")
        .distinct()
        .select(
            "product_id", *EDIT_ORDER, when(~col("is_delete"), row_image).alias("after")
        )
    )
    # A product's snapshot row has a null edit time, so it sorts before the product's edits.
    snapshot_rows = catalog.join(
        edits.select("product_id").distinct(), "product_id", "left_semi"
    )
    history = edit_images.unionByName(
        snapshot_rows.select("product_id", row_image.alias("after")),
        allowMissingColumns=True,
    )
    transitions = with_previous_value(
        history, ["product_id"], EDIT_ORDER, "after"
    ).withColumnRenamed("previous", "before")
    return _row_images(transitions.filter(col("edit_id").isNotNull()), "edit_id")


def find_stale_matches(
    matches: DataFrame, catalog: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return matches whose analog has since been deleted, recategorized or given a new description."""

    def has_changed(col_name: str) -> Column:
        return ~col(f"old.{col_name}").eqNullSafe(col(col_name))

    reason = (
        when(col("is_delete"), "removed")
        .when(has_changed("category") | has_changed("subcategory"), "recategorized")
        .when(has_changed("description"), "text_changed")
    )
    tracked_cols = ["category", "subcategory", "description"]
    stale_analogs = (
        get_latest_records(
            edits.select("product_id", *EDIT_ORDER, "is_delete", *tracked_cols),
            ["product_id"],
            EDIT_ORDER,
        )
        .join(
            catalog.select("product_id", struct(*tracked_cols).alias("old")),
            "product_id",
        )
        .select(col("product_id").alias(MATCH_ID_COL), reason.alias("reason"))
        .dropna()
    )
    return lookup(
        matches.select(QUERY_ID_COL, MATCH_ID_COL), stale_analogs, MATCH_ID_COL
    ).distinct()


def plan_embedding_updates(
    catalog: DataFrame,
    edits: DataFrame,
    embeddings: DataFrame,
    new_products: DataFrame,
    dimensions: int,
) -> DataFrame:
    """Return the action (add, refresh or drop) for each product whose embedding is out of sync with the edited catalog."""
    latest_edits = get_latest_records(
        edits.select("product_id", *EDIT_ORDER, "is_delete", "description"),
        ["product_id"],
        EDIT_ORDER,
    )
    products = (
        catalog.select("product_id", col("description").alias("old_text"))
        .join(latest_edits, "product_id", "full")
        .withColumn(
            "text",
            when(col("is_delete").isNull(), col("old_text")).when(
                ~col("is_delete"), col("description")
            ),
        )
    )
    products_with_text = products.filter(trim("text") != "").select(
        "product_id", (~col("text").eqNullSafe(col("old_text"))).alias("rewritten")
    )
    embedding_status = embeddings.select(
        "product_id", is_valid_vector("embedding", dimensions).alias("usable")
    )
    new_product_flags = new_products.select(
        col("new_product_id").alias("product_id"), lit(True).alias("is_new")
    )
    sync_action = (
        when(col("rewritten").isNull(), when(col("is_new").isNull(), "drop"))
        .when(col("usable").isNull(), "add")
        .when(col("rewritten") | ~col("usable"), "refresh")
    )
    return (
        embedding_status.join(new_product_flags, "product_id", "left")
        .join(products_with_text, "product_id", "full")
        .select("product_id", sync_action.alias("sync_action"))
        .dropna()
    )


def _row_images(transitions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert ``before`` and ``after`` structs into change records; a null struct means the row does not exist."""
    before, after = col("before"), col("after")
    before_change_type = when(after.isNull(), "delete").otherwise("update_preimage")
    after_change_type = when(before.isNull(), "insert").otherwise("update_postimage")
    images = array(
        struct(before_change_type.alias("change_type"), before.alias("image")),
        struct(after_change_type.alias("change_type"), after.alias("image")),
    )
    return (
        transitions.filter(~before.eqNullSafe(after))
        .select(*passthrough_cols, inline(images))
        .filter(col("image").isNotNull())
        .select(*passthrough_cols, "change_type", "image.*")
    )
