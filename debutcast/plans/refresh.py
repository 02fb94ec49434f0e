"""Incremental refresh of stored forecasts after catalog edits and new actuals."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from debutcast.operators.actuals import MONTH_KEY, loaded_since
from debutcast.operators.analog_search import (
    prepare_queries,
    find_nearest_products,
    select_valid_vectors,
)
from debutcast.operators.changes import (
    EDIT_ORDER,
    merge_edits,
    merge_latest,
    filter_newer_than_stored,
)
from debutcast.operators.forecasts import (
    PRODUCT_ID_COL,
    compare_forecasts,
    monthly_forecast,
)
from debutcast.operators.matches import (
    QUERY_ID_COL,
    find_products_to_rematch,
    with_similarity,
)
from debutcast.operators.signatures import find_affected_products, monthly_signatures
from debutcast.session import (
    materialize,
    materialize_all,
    scratch_scope,
    run_concurrently,
)
from debutcast.sources.schemas import CATALOG_COLUMNS, EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse


def refresh_forecasts_after_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: str = "2026-03-01",
    matches: int = 3,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Propagate catalog edits and new actuals to the stored forecasts and report how each forecast changed.

    The first run bootstraps from the unedited catalog and the actuals loaded before ``since``. Every run
    then merges pending changes into ``product_catalog`` and ``monthly_actuals``, and recomputes
    ``refreshed_matches``, ``refreshed_signatures`` and ``refreshed_forecasts`` for potentially affected
    products. Nothing is written if there are no changes. The embeddings and text of unedited products
    are assumed to be unchanged.
    """
    plan = _StoredPlan(
        Warehouse(spark, data_dir), Warehouse(spark, out_dir), matches, dimensions
    )
    with scratch_scope(spark):
        loads = plan.new_loads() if plan.exists() else plan.start(since)
        plan.refresh(loads)
    return plan.moves()


class _StoredPlan:
    """Refresh state for one output directory. Merges are idempotent, and changes are marked as applied last."""

    def __init__(
        self, inputs: Warehouse, outputs: Warehouse, count: int, dimensions: int
    ):
        self._inputs = inputs
        self._outputs = outputs
        self._count = count
        self._products = inputs.read("new_products")
        self._vectors = select_valid_vectors(
            inputs.read("product_embeddings"), dimensions
        )
        self._catalog = outputs.table("product_catalog", ["product_id"])
        self._actuals = outputs.table("monthly_actuals", MONTH_KEY)
        self._matches = outputs.table("refreshed_matches", [QUERY_ID_COL])
        self._signatures = outputs.table("refreshed_signatures", [QUERY_ID_COL])
        self._forecasts = outputs.table("refreshed_forecasts", [PRODUCT_ID_COL])
        self._applied_edits = outputs.table("refreshed_applied_edits", ["product_id"])
        self._applied_loads = outputs.table("refreshed_applied_loads", MONTH_KEY)
        # Single row: the match and forecast table versions before the last refresh, and whether it completed.
        self._baseline = outputs.table("refreshed_baseline")

    def exists(self) -> bool:
        return self._baseline.exists()

    def start(self, since: str) -> DataFrame:
        """Build initial forecasts for all products, reusing tables that other jobs wrote to the output directory.

        Returns the ``new_loads``, which are always a subset of the loads excluded from this initial build.
        """
        recent_loads = self._inputs.read_incoming("monthly_actuals").filter(
            loaded_since(since)
        )
        # These loads are newer than everything merged below, so compare them only with previously stored rows.
        new_loads = filter_newer_than_stored(self._actuals, recent_loads, ["loaded_at"])

        def initialize_matches() -> DataFrame:
            if not self._catalog.exists():
                self._catalog.overwrite(self._inputs.read("product_catalog"))
            return self._matches.overwrite(self._search(self._products, self._queries))

        def initialize_actuals() -> None:
            merge_latest(
                self._actuals,
                self._inputs.read_incoming("monthly_actuals").filter(
                    ~loaded_since(since)
                ),
                ["loaded_at"],
            )
            self._applied_loads.overwrite(
                self._actuals.read()
                .groupBy(MONTH_KEY)
                .agg(F.max("loaded_at").alias("loaded_at"))
            )

        matches, _ = run_concurrently(
            self._inputs.spark, initialize_matches, initialize_actuals
        )
        signatures = self._signatures.overwrite(
            monthly_signatures(matches, self._actuals.read())
        )
        self._forecasts.overwrite(monthly_forecast(signatures, self._products))
        self._mark(
            self._matches.version(), self._forecasts.version(), is_finished=False
        )
        return new_loads

    def new_loads(self) -> DataFrame:
        """Return the latest load per item and month, unless a completed refresh has already applied it."""
        return filter_newer_than_stored(
            self._applied_loads,
            self._inputs.read_incoming("monthly_actuals"),
            ["loaded_at"],
        )

    def refresh(self, new_loads: DataFrame) -> None:
        """Apply pending edits and loads, and sync products added to or removed from ``new_products``."""
        spark = self._inputs.spark
        edits, loads = materialize_all(
            filter_newer_than_stored(
                self._applied_edits, self._inputs.read("catalog_edits"), EDIT_ORDER
            ),
            new_loads,
        )
        *versions, is_finished = self._baseline.read().first()
        if is_finished:
            if (
                edits.isEmpty()
                and loads.isEmpty()
                and self._come_or_gone(self._matches.read()).isEmpty()
            ):
                return
            versions = [self._matches.version(), self._forecasts.version()]
            self._mark(*versions, is_finished=False)

        rematched_ids, _ = run_concurrently(
            spark,
            lambda: self._rematch(edits, versions[0]),
            lambda: merge_latest(self._actuals, loads, ["loaded_at"]),
        )
        self._reforecast(
            materialize(
                rematched_ids.union(
                    find_affected_products(self._matches.read(), loads)
                ).distinct()
            )
        )
        run_concurrently(
            spark,
            lambda: self._applied_edits.merge(edits.select("product_id", *EDIT_ORDER)),
            lambda: self._applied_loads.merge(loads.select(*MONTH_KEY, "loaded_at")),
        )
        self._mark(*versions, is_finished=True)

    def moves(self) -> DataFrame:
        """Compare the forecasts before and after the last refresh."""
        matches_version, forecasts_version, _ = self._baseline.read().first()
        before = self._forecasts.read(as_of=forecasts_version)
        after = self._forecasts.read()
        return compare_forecasts(
            before,
            after,
            self._matches.read(as_of=matches_version),
            self._matches.read(),
        )

    @cached_property
    def _queries(self) -> DataFrame:
        """The new products that have an embedding, materialized once and shared by all searches in a run."""
        return prepare_queries(self._products, self._vectors)

    def _rematch(self, edits: DataFrame, baseline_version: int) -> DataFrame:
        """Merge the edits, rematch the products whose baseline matches may change, and return their IDs."""
        applied_edits = self._outputs.table(
            "product_catalog_applied_edits", ["product_id"]
        )
        upserts = edits.filter(~col("is_delete"))
        _, candidate_matches = run_concurrently(
            self._inputs.spark,
            lambda: merge_edits(
                self._catalog,
                applied_edits,
                edits,
                lambda df: df.select(*CATALOG_COLUMNS),
            ),
            lambda: materialize(
                find_nearest_products(
                    self._products, upserts, self._vectors, 1, queries=self._queries
                )
            ),
        )
        old_matches = self._matches.read(as_of=baseline_version)
        affected_ids = find_products_to_rematch(
            old_matches, edits, candidate_matches, self._count
        ).union(self._come_or_gone(old_matches))
        affected_ids = materialize(affected_ids.distinct())
        products = self._products.join(
            affected_ids.toDF(PRODUCT_ID_COL), PRODUCT_ID_COL, "left_semi"
        )
        queries = materialize(
            self._queries.join(affected_ids.toDF("query_id"), "query_id", "left_semi")
        )
        self._matches.merge(self._search(products, queries), touched=affected_ids)
        return affected_ids

    def _come_or_gone(self, matches: DataFrame) -> DataFrame:
        """Return the IDs of new products with an embedding but no matches, and of matched products no longer planned."""
        planned_ids = self._queries.select("query_id")
        return (
            matches.select(QUERY_ID_COL)
            .distinct()
            .union(planned_ids)
            .groupBy(QUERY_ID_COL)
            .count()
            .filter("count = 1")
            .select(QUERY_ID_COL)
        )

    def _reforecast(self, affected_ids: DataFrame) -> None:
        signatures = materialize(
            monthly_signatures(
                materialize(self._matches.read(only=affected_ids)), self._actuals.read()
            )
        )
        self._signatures.merge(signatures, touched=affected_ids)
        self._forecasts.merge(
            monthly_forecast(signatures, self._products),
            touched=affected_ids.toDF(PRODUCT_ID_COL),
        )

    def _search(self, products: DataFrame, queries: DataFrame) -> DataFrame:
        catalog = self._outputs.read("product_catalog")
        neighbors = find_nearest_products(
            products, catalog, self._vectors, self._count, queries=queries
        )
        return with_similarity(neighbors, products, catalog)

    def _mark(self, matches: int, forecasts: int, is_finished: bool) -> None:
        state = self._inputs.spark.range(1, numPartitions=1).select(
            *map(lit, (matches, forecasts, is_finished))
        )
        self._baseline.overwrite(
            state.toDF("matches_version", "forecasts_version", "is_finished")
        )
