"""The fiscal calendar table and validation of actuals against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    trunc,
    weekofyear,
    when,
    year,
)

from debutcast.functions.calendar import (
    first_sales_week_start,
    fiscal_year_start,
    period_start_date,
    period_index,
    period_number,
    week_start,
    weeks_in_period,
)
from debutcast.functions.measures import or_zero
from debutcast.operators.actuals import get_latest_actuals


def build_weekly_calendar(dates: DataFrame) -> DataFrame:
    """Return one row per Monday for the full fiscal years covering a single-column DataFrame of dates."""
    date_range = dates.toDF("day").agg(
        fiscal_year_start(period_index(F.min("day"))).alias("opening"),
        fiscal_year_start(period_index(F.max("day")) + 12).alias("closing"),
    )
    monday_offsets = date_range.select(
        "opening", explode(sequence(lit(0), datediff("closing", "opening") - 1, lit(7)))
    )
    period = period_index("week_start")
    return monday_offsets.select(date_add("opening", "col").alias("week_start")).select(
        "week_start",
        year(fiscal_year_start(period)).alias("fiscal_year"),
        period_number(period).alias("fiscal_period"),
        (datediff("week_start", fiscal_year_start(period)) / 7 + 1)
        .cast("int")
        .alias("fiscal_week"),
        period_start_date(period).alias("period_start"),
        weeks_in_period(period).alias("weeks_in_period"),
        trunc("week_start", "month").alias("month_start"),
    )


def find_calendar_violations(period_actuals: DataFrame) -> DataFrame:
    """Return rows whose period number or start date does not match the fiscal calendar.

    An item's earliest row holds its launch date, which only has to be a Monday.
    """
    period_start = col("period_start")
    is_launch = period_start == F.min(period_start).over(Window.partitionBy("item_id"))
    expected_start = when(is_launch, week_start(period_start)).otherwise(
        col("calendar_start")
    )
    return (
        period_actuals.select("item_id", "period_start", "fiscal_period")
        .distinct()
        .withColumn("expected_period", period_number(period_index(period_start)))
        .withColumn("calendar_start", period_start_date(period_index(period_start)))
        .withColumn(
            "wrong_period", ~col("fiscal_period").eqNullSafe(col("expected_period"))
        )
        .withColumn("wrong_start", period_start != expected_start)
        .filter(col("wrong_period") | col("wrong_start"))
    )


def reconcile_actuals(
    monthly_actuals: DataFrame, period_actuals: DataFrame
) -> DataFrame:
    """Compare cumulative monthly and fiscal-period units on each Monday that starts both a month and a period."""
    monthly_units = get_latest_actuals(monthly_actuals).select(
        "item_id",
        first_sales_week_start(add_months("month_start", 1)).alias("boundary_date"),
        or_zero("units_actual_month").alias("in_month"),
    )
    period_units = (
        period_actuals.select("item_id", "period_start", "units_actual_period")
        .distinct()
        .select(
            "item_id",
            period_start_date(period_index("period_start") + 1).alias("boundary_date"),
            or_zero("units_actual_period").alias("in_period"),
        )
    )
    cumulative_window = Window.partitionBy("item_id").orderBy("boundary_date")
    period_end = when(col("in_period").isNotNull(), col("boundary_date"))
    return (
        monthly_units.unionByName(period_units, allowMissingColumns=True)
        .select(
            "*",
            F.sum("in_month").over(cumulative_window).alias("monthly_units"),
            F.sum("in_period").over(cumulative_window).alias("period_units"),
            F.max(period_end).over(cumulative_window).alias("last_period_end"),
        )
        .filter(
            col("in_month").isNotNull()
            & (col("last_period_end") == col("boundary_date"))
        )
        .select("item_id", "boundary_date", "monthly_units", "period_units")
        .withColumn("agrees", col("monthly_units") == col("period_units"))
    )


def check_launch_dates(
    period_actuals: DataFrame, monthly_actuals: DataFrame, features: DataFrame
) -> DataFrame:
    """Check each item's launch date against its planned launch week and its first month of actuals."""
    first_months = monthly_actuals.groupBy("item_id").agg(
        F.min("month_start").alias("first_month")
    )
    return (
        period_actuals.groupBy("item_id")
        .agg(F.min("period_start").alias("launch_date"))
        .withColumn("iso_week", weekofyear("launch_date"))
        .join(features.select("item_id", "launch_abs_week"), "item_id", "left")
        .join(first_months, "item_id", "left")
        .withColumn("week_agrees", col("launch_abs_week") == col("iso_week"))
        .withColumn("month_agrees", col("first_month") == trunc("launch_date", "month"))
    )
