"""Monthly and fiscal actuals, aligned to each item's launch.

A *launch curve* is one row per item: ``units`` holds the units sold in each of its first
months (or periods, or weeks), ``total`` their sum and ``first_step`` the launch time step.
Signatures, forecasts and backtests are all built from launch curves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    expr,
    inline,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from debutcast.functions.calendar import (
    BASE_YEAR,
    HORIZON_MONTHS,
    month_index,
    period_index,
    week_to_month,
    wrapped_month_offset,
)
from debutcast.functions.measures import is_true

MONTH_KEY = ["item_id", "month_start"]


def get_latest_actuals(monthly_actuals: DataFrame) -> DataFrame:
    """Deduplicate actuals, keeping the most recently loaded values per item and month.

    The result has at most one row per item and calendar month, so downstream windows and
    joins by item stay bounded regardless of the number of restatements.
    """
    # Rows loaded from files have no load timestamp and are treated as the oldest.
    load_order = expr("coalesce(loaded_at, TIMESTAMP_NTZ '0001-01-01')")
    value_cols = [name for name in monthly_actuals.columns if name not in MONTH_KEY]
    latest = monthly_actuals.groupBy(MONTH_KEY).agg(
        *(max_by(name, load_order).alias(name) for name in value_cols)
    )
    return latest.select(monthly_actuals.columns)


def loaded_since(timestamp: str) -> Column:
    """Return a predicate for rows loaded at or after ``timestamp``; false if ``loaded_at`` is null."""
    return is_true(col("loaded_at") >= lit(timestamp).cast("timestamp_ntz"))


def filter_items(series: DataFrame, items: DataFrame | None) -> DataFrame:
    """Filter an aggregated series to the ``item_id`` values in ``items``, or keep all rows if it is None.

    Spark pushes a small item list below the aggregation, so other items are dropped during the scan.
    Joining a large list reuses the shuffle by item that is needed downstream anyway.
    """
    return series if items is None else series.join(items, "item_id", "left_semi")


def months_since_launch() -> Column:
    """Return calendar months since the item's earliest month. Expects one row per item and month."""
    month = month_index("month_start")
    return month - F.min(month).over(Window.partitionBy("item_id"))


def collect_first_steps(
    series: DataFrame, step: Column, length: int = HORIZON_MONTHS, **values: Column
) -> DataFrame:
    """Collect each value into one array per item, covering its first ``length`` time steps.

    ``series`` must have at most one row per item and ``step``. Missing steps become nulls, so
    later steps keep their positions. ``first_step`` and ``last_step`` span the whole series.
    """
    steps = series.select(
        "item_id",
        step.alias("step"),
        *(value.alias(name) for name, value in values.items()),
    )

    def pivot_to_array(name: str) -> Column:
        elements = ", ".join(
            f"max(IF(step = first_step + {offset}, {name}, NULL))"
            for offset in range(length)
        )
        return expr(f"array({elements})").alias(name)

    return (
        steps.withColumn(
            "first_step", F.min("step").over(Window.partitionBy("item_id"))
        )
        .groupBy("item_id", "first_step")
        .agg(F.max("step").alias("last_step"), *map(pivot_to_array, values))
    )


def with_total(curves: DataFrame, length: int = HORIZON_MONTHS) -> DataFrame:
    """Add ``total``, the sum of ``units``; it is null if any step is missing."""
    return curves.withColumn(
        "total", expr(" + ".join(f"units[{offset}]" for offset in range(length)))
    )


def monthly_curves(
    monthly_actuals: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Build monthly curves for complete launches: six months of non-null units and a positive total.

    ``stocked_out`` flags each month in which the item was out of stock in any week. Pass
    ``items`` to avoid shuffling items that are not needed.
    """
    curves = collect_first_steps(
        filter_items(get_latest_actuals(monthly_actuals), items),
        month_index("month_start"),
        units=col("units_actual_month"),
        stocked_out=is_true(col("oos_weeks") > 0),
    )
    return with_total(curves).filter(col("total") > 0)


def build_period_curves(
    period_actuals: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Build fiscal-period curves for complete launches, indexed by start date rather than period number."""
    periods = (
        period_actuals.select("item_id", "period_start", "units_actual_period")
        .distinct()
        .groupBy("item_id", period_index("period_start").alias("period"))
        .agg(F.sum("units_actual_period").alias("units"))
    )
    curves = collect_first_steps(
        filter_items(periods, items), col("period"), units=col("units")
    )
    return with_total(curves).filter(col("total") > 0)


def actuals_from_launch(monthly_actuals: DataFrame) -> DataFrame:
    """Return the latest actuals with their calendar month number (``launch_month``) and months since launch."""
    return get_latest_actuals(monthly_actuals).select(
        *MONTH_KEY,
        F.month("month_start").alias("launch_month"),
        months_since_launch().alias("months_since_launch"),
        "title",
        "units_actual_month",
        "promo_weeks",
    )


def aligned_by_launch_week(
    monthly_actuals: DataFrame, features: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute each month's offset from the month of the item's planned launch week.

    ``sales_month_offset`` is the offset of the sales month. ``normalized_month`` is the month offset
    of the launch week from the item's earliest launch, and is 0 for an item that launched once.
    """
    launch_month = col("actual_launch_month")
    min_launch_month = col("min_launch_month")
    launches = _planned_launch_months(features, base_year).withColumn(
        "min_launch_month", F.min(launch_month).over(Window.partitionBy("item_id"))
    )
    offsets = {
        "normalized_month": wrapped_month_offset(launch_month, min_launch_month),
        "sales_month_offset": wrapped_month_offset(
            F.month("month_start"), min_launch_month
        ),
    }
    return (
        monthly_actuals.select(MONTH_KEY)
        .distinct()
        .join(launches, "item_id")
        .withColumns(offsets)
    )


def aligned_by_calendar_minimum(monthly_actuals: DataFrame) -> DataFrame:
    """Compute each month's offset from the item's minimum calendar month number, ignoring the year."""
    return (
        get_latest_actuals(monthly_actuals)
        .withColumn("launch_month", F.month("month_start"))
        .withColumn(
            "actual_launch_month",
            F.min("launch_month").over(Window.partitionBy("item_id")),
        )
        .withColumn(
            "normalized_month", col("launch_month") - col("actual_launch_month")
        )
        .select(
            *MONTH_KEY,
            "launch_month",
            "actual_launch_month",
            "normalized_month",
            "units_actual_month",
        )
    )


def offset_sequences(
    monthly_actuals: DataFrame, features: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Return the distinct offsets per item and alignment rule, and whether they are consecutive from 0."""

    def distinct_offsets(offset_fn: Callable[[Column], Column]) -> Column:
        return sort_array(array_distinct(transform("months", offset_fn)))

    planned_month = col("actual_launch_month")
    alignments = {
        "first_month": distinct_offsets(
            lambda month: month_index(month) - month_index("earliest")
        ),
        "calendar_minimum": distinct_offsets(
            lambda month: F.month(month) - col("smallest")
        ),
        "launch_week": when(
            planned_month.isNotNull(),
            distinct_offsets(
                lambda month: wrapped_month_offset(F.month(month), planned_month)
            ),
        ),
    }
    item_months = monthly_actuals.groupBy("item_id").agg(
        collect_set("month_start").alias("months"),
        F.min("month_start").alias("earliest"),
        F.min(F.month("month_start")).alias("smallest"),
    )
    rule_structs = [
        struct(lit(rule).alias("alignment"), offsets.alias("offsets"))
        for rule, offsets in alignments.items()
    ]
    return (
        item_months.join(_planned_launch_months(features, base_year), "item_id", "left")
        .select("item_id", inline(array(*rule_structs)))
        .filter(col("offsets").isNotNull())
        .withColumn(
            "is_sequential", col("offsets") == sequence(lit(0), size("offsets") - 1)
        )
    )


def _planned_launch_months(features: DataFrame, base_year: int) -> DataFrame:
    launch_week = col("launch_abs_week")
    return features.filter(launch_week.isNotNull()).select(
        "item_id", week_to_month(launch_week, base_year).alias("actual_launch_month")
    )
