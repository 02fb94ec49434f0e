"""Jobs that forecast new products and publish or restate forecasts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from debutcast.models.scale_model import TrainingSet, with_quantiles
from debutcast.operators import forecasts
from debutcast.operators.actuals import monthly_curves, build_period_curves
from debutcast.operators.matches import QUERY_ID_COL, get_matched_item_ids
from debutcast.operators.scale import scale_from_analogs
from debutcast.operators.signatures import AGE_COL, blend_curves, monthly_signatures
from debutcast.plans.signatures import weekly_shape_signatures
from debutcast.session import materialize, run_concurrently
from debutcast.sources.csv_files import CsvTable
from debutcast.sources.saved_models import SavedModel
from debutcast.sources.schemas import SCHEMAS
from debutcast.sources.warehouse import Warehouse


def forecast_new_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast six months per new product by multiplying its predicted scale by its analogs' shape.

    Trains the scale model on all labelled items, unless ``model_dir`` points to the output directory of a
    job that saved one. Overwrites ``new_product_forecasts``.
    """
    inputs = Warehouse(spark, data_dir)
    features = inputs.read_spread("scale_features")
    new_products = inputs.read("new_products")

    def load_or_fit_model() -> PipelineModel:
        if model_dir:
            return SavedModel(Warehouse(spark, model_dir), "scale_model").load()
        return TrainingSet(features).fit()

    model, shapes = run_concurrently(
        spark,
        load_or_fit_model,
        lambda: materialize(
            _signatures(inputs).select(QUERY_ID_COL, AGE_COL, "shape_share")
        ),
    )
    scales = model.transform(
        _filter_new_product_features(features, new_products)
    ).select(
        col("item_id").alias(QUERY_ID_COL), col("predicted_units").alias("scale_units")
    )
    forecast = forecasts.monthly_forecast(
        shapes.join(scales, QUERY_ID_COL), new_products
    )
    return Warehouse(spark, out_dir).write("new_product_forecasts", forecast)


def forecast_monthly_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast low, median and high scenarios per new product and month, for scheduling inventory receipts.

    The median allocates the median six-month units by the analogs' shape, treating months with net
    returns as 0. The low and high scenarios add the forecast errors of past launches at the same
    month since launch, giving a prediction interval with about 80% coverage.
    """
    inputs = Warehouse(spark, data_dir)
    features = inputs.read_spread("scale_features")
    scales, curves = run_concurrently(
        spark,
        lambda: materialize(
            with_quantiles(features, features, [50]).select("item_id", "units_p50")
        ),
        lambda: materialize(monthly_curves(inputs.read("monthly_actuals"))),
    )
    errors = forecasts.monthly_error_ranges(
        curves, scales, inputs.read("product_catalog")
    )
    signatures = blend_curves(inputs.read("analog_matches"), curves)
    return forecasts.range_forecast(
        signatures, scales, errors, inputs.read("new_products")
    )


def median_analog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each month as the median of the analogs' sales, and include their range."""
    inputs = Warehouse(spark, data_dir)
    matches = inputs.read("analog_matches")
    curves = monthly_curves(
        inputs.read("monthly_actuals"), get_matched_item_ids(matches)
    )
    return forecasts.median_forecast(matches, curves, inputs.read("new_products"))


def period_analog_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast six fiscal periods per new product and write ``new_product_period_forecasts``."""
    forecast = _build_period_forecast(Warehouse(spark, data_dir))
    return Warehouse(spark, out_dir).write("new_product_period_forecasts", forecast)


def weekly_analog_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast 26 weeks per new product, as a common basis for the monthly and fiscal plans.

    The shape comes from the analogs' door sales, and the scale from their chain-wide six-month
    units, as the door data covers only a sample of stores. Overwrites ``new_product_weekly_forecasts``.
    """
    return Warehouse(spark, out_dir).write(
        "new_product_weekly_forecasts", _build_weekly_forecast(spark, data_dir)
    )


def weekly_forecast_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weekly forecast by calendar month, so that it reconciles with the fiscal plan."""
    return forecasts.roll_up_weekly_forecast(
        _build_weekly_forecast(spark, data_dir), ["month_start"], "monthly_units_p50"
    )


def weekly_forecast_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weekly forecast by fiscal period, so that it reconciles with the monthly plan."""
    period_cols = ["fiscal_period", "period_start"]
    return forecasts.roll_up_weekly_forecast(
        _build_weekly_forecast(spark, data_dir), period_cols, "period_units_p50"
    )


def publish_all_item_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish analog forecasts for new products and existing forecasts for historical items as CSV.

    Overwrites ``all_item_monthly_forecasts`` and returns the rows as read back from its files.
    """
    inputs = Warehouse(spark, data_dir)
    forecast = forecasts.monthly_forecast(
        _signatures(inputs), inputs.read("new_products")
    )
    return _publish_forecast_csv(
        forecast, "monthly_forecasts", inputs, Warehouse(spark, out_dir)
    )


def publish_all_item_period_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the fiscal-period forecasts of new and historical items as CSV, for the finance plan.

    Overwrites ``all_item_period_forecasts`` and returns the rows as read back from its files.
    """
    inputs = Warehouse(spark, data_dir)
    return _publish_forecast_csv(
        _build_period_forecast(inputs),
        "period_forecasts",
        inputs,
        Warehouse(spark, out_dir),
    )


def monthly_forecast_to_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate monthly forecasts to fiscal periods, preserving each item's total."""
    return forecasts.months_to_periods(
        Warehouse(spark, data_dir).read("monthly_forecasts")
    )


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up forecasts to subcategory, category and chain level, with the contribution of new products."""
    inputs = Warehouse(spark, data_dir)
    return forecasts.rollup(
        inputs.read("monthly_forecasts"),
        inputs.read("new_products"),
        inputs.read("product_catalog"),
    )


def in_season_reforecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate the six-month units of recently launched products from their first actuals."""
    inputs = Warehouse(spark, data_dir)
    return forecasts.reforecast(
        _signatures(inputs), inputs.read("monthly_actuals"), inputs.read("new_products")
    )


def _signatures(inputs: Warehouse) -> DataFrame:
    return monthly_signatures(
        inputs.read("analog_matches"), inputs.read("monthly_actuals")
    )


def _build_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Warehouse(spark, data_dir)
    new_products = inputs.read("new_products")
    scales = scale_from_analogs(
        new_products, inputs.read("analog_matches"), inputs.read("scale_features")
    )
    return forecasts.weekly_forecast(
        weekly_shape_signatures(spark, data_dir), scales, new_products
    )


def _build_period_forecast(inputs: Warehouse) -> DataFrame:
    matches = inputs.read("analog_matches")
    curves = build_period_curves(
        inputs.read("period_actuals"), get_matched_item_ids(matches)
    )
    return forecasts.period_forecast(matches, curves, inputs.read("new_products"))


def _filter_new_product_features(
    features: DataFrame, new_products: DataFrame
) -> DataFrame:
    return features.join(
        new_products.select(col("new_product_id").alias("item_id")),
        "item_id",
        "left_semi",
    )


def _publish_forecast_csv(
    forecast: DataFrame, table_name: str, inputs: Warehouse, outputs: Warehouse
) -> DataFrame:
    all_forecasts = forecasts.with_historical_items(
        forecast, inputs.read("new_products"), inputs.read(table_name)
    )
    return CsvTable(
        outputs.spark, outputs.path(f"all_item_{table_name}"), SCHEMAS[table_name]
    ).overwrite(all_forecasts)
