"""Change data capture (CDC) jobs for the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from debutcast.models.encoders import load_encoder
from debutcast.operators import changes
from debutcast.session import materialize
from debutcast.sources.schemas import CATALOG_COLUMNS, EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse


def merge_catalog_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored ``product_catalog``.

    The first run initializes the table from the source snapshot. Edits may arrive out of order,
    across any number of runs, and more than once.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    catalog = outputs.table("product_catalog", ["product_id"])
    if not catalog.exists():
        catalog.overwrite(inputs.read("product_catalog"))
    applied_edits = outputs.table("product_catalog_applied_edits", ["product_id"])
    changes.merge_edits(
        catalog,
        applied_edits,
        inputs.read("catalog_edits"),
        lambda edits: edits.select(*CATALOG_COLUMNS),
    )
    return catalog.read()


def catalog_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each product's row before and after every edit to ``catalog_change_feed``."""
    inputs = Warehouse(spark, data_dir)
    feed = changes.build_change_feed(
        inputs.read("product_catalog"), inputs.read("catalog_edits")
    )
    return Warehouse(spark, out_dir).write("catalog_change_feed", feed)


def catalog_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the net inserts, deletes and updates between the snapshot and the edited catalog."""
    inputs = Warehouse(spark, data_dir)
    return changes.compute_net_changes(
        inputs.read("product_catalog"), inputs.read("catalog_edits")
    )


def stale_matches_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches invalidated by catalog edits, so that only the affected products are rematched."""
    inputs = Warehouse(spark, data_dir)
    return changes.find_stale_matches(
        inputs.read("analog_matches"),
        inputs.read("product_catalog"),
        inputs.read("catalog_edits"),
    )


def plan_embedding_sync(
    spark: SparkSession, data_dir: str, *, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """List the vectors to add, refresh or drop to sync the embeddings with the edited catalog."""
    inputs = Warehouse(spark, data_dir)
    return changes.plan_embedding_updates(
        inputs.read("product_catalog"),
        inputs.read("catalog_edits"),
        inputs.read("product_embeddings"),
        inputs.read("new_products"),
        dimensions,
    )


def apply_embedding_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    encoder_dir: str,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Apply ``plan_embedding_sync`` to the stored ``product_embeddings``, encoding only products in the plan.

    ``encoder_dir`` holds the model that produced the existing vectors: a pretrained one, or the one saved by
    ``embed_products``. The first run initializes the table from the source embeddings.
    """
    inputs = Warehouse(spark, data_dir)
    target = Warehouse(spark, out_dir).table("product_embeddings", ["product_id"])
    if not target.exists():
        target.overwrite(inputs.read("product_embeddings"))
    sync_plan = materialize(plan_embedding_sync(spark, data_dir, dimensions=dimensions))
    products = changes.apply_edits_to_catalog(
        inputs.read("product_catalog"), inputs.read("catalog_edits")
    )
    to_encode = products.join(
        sync_plan.filter(col("sync_action") != "drop"), "product_id"
    ).select("product_id", "description")
    vectors = load_encoder(spark, encoder_dir, dimensions).embed(to_encode)
    target.merge(
        vectors.withColumn("embedding", col("embedding").cast("array<float>")),
        touched=sync_plan,
    )
    return target.read()
