"""Jobs that build the 4-4-5 fiscal calendar and validate actuals against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from debutcast.operators import fiscal
from debutcast.sources.warehouse import Warehouse


def fiscal_calendar_445(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the weeks of all fiscal years with actuals or forecasts to ``fiscal_calendar``."""
    inputs = Warehouse(spark, data_dir)
    actual_dates, forecast_dates = (
        inputs.read(name).select("period_start")
        for name in ("period_actuals", "period_forecasts")
    )
    return Warehouse(spark, out_dir).write(
        "fiscal_calendar",
        fiscal.build_weekly_calendar(actual_dates.union(forecast_dates)),
    )


def validate_fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the period actuals whose period number or start date does not match the fiscal calendar."""
    return fiscal.find_calendar_violations(
        Warehouse(spark, data_dir).read("period_actuals")
    )


def reconcile_months_and_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative monthly and fiscal units wherever the two calendars share a boundary."""
    inputs = Warehouse(spark, data_dir)
    return fiscal.reconcile_actuals(
        inputs.read("monthly_actuals"), inputs.read("period_actuals")
    )


def launch_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each item's launch date against its planned launch week and its first month."""
    inputs = Warehouse(spark, data_dir)
    return fiscal.check_launch_dates(
        inputs.read("period_actuals"),
        inputs.read("monthly_actuals"),
        inputs.read("scale_features"),
    )
