"""Jobs that aggregate and analyze weekly sales per door (store)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debutcast.operators import door_sales
from debutcast.sources.warehouse import Warehouse


def weekly_to_monthly_actuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate weekly door sales into each item's first six months and write ``door_monthly_actuals``."""
    inputs = Warehouse(spark, data_dir)
    monthly_actuals = door_sales.aggregate_first_months(
        inputs.read("weekly_door_sales"), inputs.read("product_catalog")
    )
    return Warehouse(spark, out_dir).write("door_monthly_actuals", monthly_actuals)


def weekly_to_period_actuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate weekly door sales into each item's first six fiscal periods and write ``door_period_actuals``."""
    period_actuals = door_sales.aggregate_first_periods(
        Warehouse(spark, data_dir).read("weekly_door_sales")
    )
    return Warehouse(spark, out_dir).write("door_period_actuals", period_actuals)


def door_rate_quantiles_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate low, median and high quantiles of weekly units per door, as new product benchmarks."""
    inputs = Warehouse(spark, data_dir)
    return door_sales.door_rate_quantiles(
        inputs.read("weekly_door_sales"), inputs.read("product_catalog")
    )


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales lift of promotion weeks over baseline weeks for each subcategory."""
    inputs = Warehouse(spark, data_dir)
    return door_sales.promotion_lift(
        inputs.read("weekly_door_sales"), inputs.read("product_catalog")
    )


def stockout_lost_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units each item lost to stock-outs, to distinguish weak demand from supply shortages."""
    return door_sales.lost_units(Warehouse(spark, data_dir).read("weekly_door_sales"))
