"""Jobs that align actuals by months since launch and model launch shapes and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debutcast.functions.calendar import BASE_YEAR
from debutcast.models import seasonality
from debutcast.models.shape_clusters import cluster_shapes
from debutcast.operators import actuals
from debutcast.session import materialize
from debutcast.sources.warehouse import Warehouse


def build_actuals_from_launch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly actuals with their offset from launch to ``monthly_actuals_from_launch``."""
    aligned_actuals = actuals.actuals_from_launch(
        Warehouse(spark, data_dir).read("monthly_actuals")
    )
    return Warehouse(spark, out_dir).write(
        "monthly_actuals_from_launch", aligned_actuals
    )


def align_by_launch_week(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Align each item's monthly actuals to the month of its planned launch week."""
    inputs = Warehouse(spark, data_dir)
    return actuals.aligned_by_launch_week(
        inputs.read("monthly_actuals"), inputs.read("scale_features"), base_year
    )


def align_by_calendar_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each item's monthly actuals to its minimum month number, for series without a launch week."""
    return actuals.aligned_by_calendar_minimum(
        Warehouse(spark, data_dir).read("monthly_actuals")
    )


def launch_sequence_check(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Check per item and alignment rule that the months since launch run from 0 without gaps."""
    inputs = Warehouse(spark, data_dir)
    return actuals.offset_sequences(
        inputs.read("monthly_actuals"), inputs.read("scale_features"), base_year
    )


def launch_shape_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 5
) -> DataFrame:
    """Cluster complete launches into typical six-month shapes that planners can use as signatures."""
    return cluster_shapes(
        actuals.monthly_curves(Warehouse(spark, data_dir).read("monthly_actuals")),
        clusters,
    )


def launch_seasonality_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit an item x age x calendar month model to complete launches, making them comparable across launch months.

    Writes each season's age and calendar factors to ``seasonality_factors``.
    """
    inputs = Warehouse(spark, data_dir)
    curves = actuals.monthly_curves(inputs.read("monthly_actuals"))
    launches = materialize(
        seasonality.prepare_seasonal_launches(curves, inputs.read("scale_features"))
    )
    factors = Warehouse(spark, out_dir).write(
        "seasonality_factors", seasonality.fit_factors(launches)
    )
    return seasonality.compute_fitted_months(launches, factors)
