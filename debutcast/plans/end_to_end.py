"""End-to-end forecasting pipeline with resumable stages.

The stages write the tables ``lookup_blend_ratios``, ``match_checks``, ``analog_signatures``
(shape and scale) and ``new_product_forecasts``. Each is labelled with a fingerprint of its
inputs. A rerun with the same ``out_dir`` skips completed stages whose inputs are
unchanged, so new actuals recompute the signatures without rerunning the search.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from debutcast.operators.analog_search import (
    make_catalog_indexer,
    find_nearest_products,
    select_valid_vectors,
)
from debutcast.operators.forecasts import monthly_forecast
from debutcast.operators.matches import build_blend_lookup, check_match_categories
from debutcast.operators.signatures import monthly_signatures
from debutcast.plans.descriptions import nearest_analogs_by_text
from debutcast.session import run_concurrently
from debutcast.sources.schemas import EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


def forecast_end_to_end_resumable(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    matches: int = 3,
    recall: float = 1.0,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Run embedding search, match validation, blending and forecasting as one resumable pipeline.

    The search is exact by default; a ``recall`` below 1 is faster but may miss true matches.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)

    def find_analogs() -> DataFrame:
        indexer = make_catalog_indexer(inputs, outputs, matches, dimensions)
        vectors = select_valid_vectors(inputs.read("product_embeddings"), dimensions)
        product_dfs = inputs.read("new_products"), inputs.read("product_catalog")
        return find_nearest_products(*product_dfs, vectors, matches, recall, indexer)

    method = inputs.fingerprint(["product_embeddings"], matches, recall, dimensions)
    return _run_stages(inputs, outputs, find_analogs, method)


def forecast_from_descriptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, matches: int = 3
) -> DataFrame:
    """Run the pipeline with analogs matched by description, for use when embeddings are unavailable."""

    def find_analogs() -> DataFrame:
        return nearest_analogs_by_text(spark, data_dir, matches=matches)

    return _run_stages(
        Warehouse(spark, data_dir),
        Warehouse(spark, out_dir),
        find_analogs,
        f"text {matches}",
    )


def _run_stages(
    inputs: Warehouse,
    outputs: Warehouse,
    find_analogs: Callable[[], DataFrame],
    method: str,
) -> DataFrame:
    new_products = inputs.read("new_products")
    catalog = inputs.read("product_catalog")
    match_fingerprint = inputs.fingerprint(["new_products", "product_catalog"], method)
    blend_fingerprint = inputs.fingerprint(["monthly_actuals"], match_fingerprint)

    def run_stage(
        name: str, fingerprint: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        table = outputs.table(name)
        if table.label() != fingerprint:
            return table.overwrite(compute(), fingerprint)
        _LOG.info("%s is up to date", table.path)
        return table.read()

    def run_match_checks() -> DataFrame:
        return run_stage(
            "match_checks",
            match_fingerprint,
            lambda: check_match_categories(ratios, new_products, catalog),
        )

    def run_forecast() -> DataFrame:
        actuals = inputs.read("monthly_actuals")
        signatures = run_stage(
            "analog_signatures",
            blend_fingerprint,
            lambda: monthly_signatures(ratios, actuals),
        )
        return run_stage(
            "new_product_forecasts",
            blend_fingerprint,
            lambda: monthly_forecast(signatures, new_products),
        )

    ratios = run_stage(
        "lookup_blend_ratios",
        match_fingerprint,
        lambda: build_blend_lookup(find_analogs(), new_products, catalog),
    )
    _, forecasts = run_concurrently(inputs.spark, run_match_checks, run_forecast)
    return forecasts
