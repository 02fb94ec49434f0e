"""Aggregations of weekly sales reports from individual stores ("doors"), the largest table.

Every result is first aggregated by item, or by item and door, using ``summarize_by_key``. Most
reports are shuffled once, while skewed keys (best sellers, which can be a large share of the table)
are aggregated in stages across all tasks. Window partitions hold at most one row per calendar week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    ceil,
    col,
    count,
    count_if,
    datediff,
    lit,
    pmod,
    row_number,
    transform,
    trunc,
    when,
    year,
)

from debutcast.functions.calendar import (
    HORIZON_MONTHS,
    fiscal_year_start,
    period_start_date,
    period_index,
    period_number,
    week_index,
    week_start,
)
from debutcast.functions.measures import is_true, or_zero, safe_divide, total
from debutcast.operators.actuals import collect_first_steps
from debutcast.operators.joins import summarize_by_key, size_aware_join
from debutcast.operators.ordering import value_at, value_positions
from debutcast.session import materialize

ITEM = ("item_id",)
ITEM_IN_DOOR = ("item_id", "door_id")


def clean_sales_reports(door_sales: DataFrame) -> DataFrame:
    """Drop reports missing an item or date, add ``week``, and fill null units and flags."""
    return door_sales.filter(
        col("item_id").isNotNull() & col("week_date").isNotNull()
    ).select(
        "report_id",
        "item_id",
        "door_id",
        week_start("week_date").alias("week"),
        or_zero("units").alias("units"),
        is_true(col("on_promo")).alias("on_promo"),
        is_true(col("out_of_stock")).alias("out_of_stock"),
        "received_at",
    )


def weekly_curves(door_sales: DataFrame, items: DataFrame, weeks: int) -> DataFrame:
    """Build weekly launch curves for the ``items`` that span at least ``weeks`` weeks and have a positive total."""
    items = materialize(items)

    def build_curves(reports: DataFrame) -> DataFrame:
        item_reports = _distinct(
            reports.join(items, "item_id", "left_semi"), "week", "units"
        )
        weekly_units = item_reports.groupBy("item_id", "week").agg(
            F.sum("units").alias("units")
        )
        return collect_first_steps(
            weekly_units, week_index("week"), weeks, units=col("units")
        )

    total_units = aggregate(
        "units", lit(0).cast("bigint"), lambda acc, units: acc + or_zero(units)
    )
    return (
        summarize_by_key(
            clean_sales_reports(door_sales), ITEM, build_curves, "report_id"
        )
        .withColumn("total", total_units)
        .filter(
            (col("last_step") - col("first_step") >= weeks - 1) & (col("total") > 0)
        )
        .withColumn("units", transform("units", or_zero))
    )


def aggregate_first_months(door_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate each item's first six months with reports; a week belongs to the month of its Monday."""
    titles = catalog.select(col("product_id").alias("item_id"), "title")
    monthly_sales = _aggregate_first_buckets(door_sales, trunc("week", "month"))
    return (
        size_aware_join(
            monthly_sales,
            titles,
            "item_id",
            (HORIZON_MONTHS + 1) * catalog.count(),
            "left",
        )
        .withColumnsRenamed({"bucket": "month_start", "units": "units_actual_month"})
        .select(
            "item_id",
            "title",
            "month_start",
            "units_actual_month",
            "promo_weeks",
            "oos_weeks",
        )
    )


def aggregate_first_periods(door_sales: DataFrame) -> DataFrame:
    """Aggregate each item's first six fiscal periods with reports; the first period starts in the launch week."""
    period = col("bucket")
    period_start = when(col("position") == 1, col("first_week")).otherwise(
        period_start_date(period)
    )
    return _aggregate_first_buckets(door_sales, period_index("week")).select(
        "item_id",
        year(fiscal_year_start(period)).alias("fiscal_year"),
        period_number(period).alias("fiscal_period"),
        period_start.alias("period_start"),
        col("units").alias("units_actual_period"),
        "promo_weeks",
        "oos_weeks",
    )


def door_rate_quantiles(door_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute P10, P50 and P90 weekly units per door, by subcategory and week since launch.

    Weekly units have low cardinality, so counting each value is exact and cheaper than a
    quantile sketch.
    """
    launches = (
        clean_sales_reports(door_sales)
        .groupBy("item_id")
        .agg(F.min("week").alias("first_week"))
    )
    items = materialize(launches.join(_select_subcategories(catalog), "item_id"))
    group_cols = ["category", "subcategory", "week_no"]
    door_weeks = summarize_by_key(
        clean_sales_reports(door_sales),
        ITEM,
        lambda reports: _aggregate_door_weeks(reports).join(items, "item_id"),
        "report_id",
    )
    observations = door_weeks.withColumn(
        "week_no", (datediff("week", "first_week") / 7).cast("int")
    )
    quantiles = [
        value_at("units", ceil(col("group_size") * percentile / 100) - 1).alias(
            f"units_p{percentile}"
        )
        for percentile in (10, 50, 90)
    ]
    positions = value_positions(observations, group_cols, "units")
    return positions.groupBy(group_cols).agg(
        F.sum("copies").alias("observations"), *quantiles
    )


def promotion_lift(door_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute lift per subcategory: promo units divided by a baseline from non-promo weeks in the same door."""
    on_promo = col("on_promo")
    units = col("units")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("promo_door_weeks", "promo_units", "baseline_units")
    ]

    def aggregate_promotions(reports: DataFrame) -> DataFrame:
        return (
            _aggregate_door_weeks(reports, "on_promo", "out_of_stock")
            .filter(~col("out_of_stock"))
            .groupBy("item_id", "door_id")
            .agg(
                count_if(on_promo).alias("promo_door_weeks"),
                F.sum(when(on_promo, units)).alias("promo_units"),
                (count_if(on_promo) * avg(when(~on_promo, units))).alias(
                    "baseline_units"
                ),
            )
            .dropna(subset=["promo_units", "baseline_units"])
        )

    item_totals = (
        summarize_by_key(
            clean_sales_reports(door_sales),
            ITEM_IN_DOOR,
            aggregate_promotions,
            "report_id",
        )
        .groupBy("item_id")
        .agg(*sum_exprs)
    )
    return (
        size_aware_join(
            item_totals, _select_subcategories(catalog), "item_id", 2 * catalog.count()
        )
        .groupBy("category", "subcategory")
        .agg(*sum_exprs)
        .withColumn("lift", safe_divide(col("promo_units"), col("baseline_units")))
    )


def lost_units(door_sales: DataFrame) -> DataFrame:
    """Estimate lost sales per item as the shortfall of out-of-stock weeks against the same door's in-stock mean."""
    out_of_stock = col("out_of_stock")
    units = col("units")
    in_stock_units = when(~out_of_stock, units)
    shortfall = when(out_of_stock & (col("baseline") > units), col("baseline") - units)

    def aggregate_weeks_with_baseline(reports: DataFrame) -> DataFrame:
        baseline = avg(in_stock_units).over(Window.partitionBy("door_id", "item_id"))
        return _aggregate_door_weeks(reports, "out_of_stock").withColumn(
            "baseline", baseline
        )

    return (
        summarize_by_key(
            clean_sales_reports(door_sales),
            ITEM_IN_DOOR,
            aggregate_weeks_with_baseline,
            "report_id",
        )
        .groupBy("item_id")
        .agg(
            count("*").alias("door_weeks"),
            count_if(out_of_stock).alias("oos_door_weeks"),
            F.sum(units).alias("units_sold"),
            total(in_stock_units).alias("in_stock_units"),
            total(shortfall).alias("lost_units"),
        )
    )


def _distinct(reports: DataFrame, *columns: str) -> DataFrame:
    """Select ``report_id``, ``item_id`` and the given columns, and deduplicate the rows."""
    return reports.select("report_id", "item_id", *columns).distinct()


def _aggregate_door_weeks(reports: DataFrame, *flag_cols: str) -> DataFrame:
    """Sum units by item, door and week; each flag is true if it is set on any report."""
    return (
        _distinct(reports, "door_id", "week", "units", *flag_cols)
        .groupBy("item_id", "door_id", "week")
        .agg(
            F.sum("units").alias("units"),
            *(bool_or(flag_col).alias(flag_col) for flag_col in flag_cols),
        )
    )


def _aggregate_first_buckets(door_sales: DataFrame, bucket: Column) -> DataFrame:
    # A month or period has at most five weeks, so an 8-bit mask is enough to count distinct weeks.
    week_bit = call_function("shiftleft", lit(1), pmod(week_index("week"), 8))

    def count_flagged_weeks(flag_col: str) -> Column:
        return bit_count(bit_or(when(col(flag_col), week_bit).otherwise(0))).cast(
            "bigint"
        )

    def aggregate_buckets(reports: DataFrame) -> DataFrame:
        return (
            _distinct(reports, "week", "units", "on_promo", "out_of_stock")
            .groupBy("item_id", bucket.alias("bucket"))
            .agg(
                F.min("week").alias("first_week"),
                F.sum("units").alias("units"),
                count_flagged_weeks("on_promo").alias("promo_weeks"),
                count_flagged_weeks("out_of_stock").alias("oos_weeks"),
            )
            .withColumn(
                "position",
                row_number().over(Window.partitionBy("item_id").orderBy("bucket")),
            )
            .filter(col("position") <= HORIZON_MONTHS)
        )

    return summarize_by_key(
        clean_sales_reports(door_sales), ITEM, aggregate_buckets, "report_id"
    )


def _select_subcategories(catalog: DataFrame) -> DataFrame:
    return catalog.select(col("product_id").alias("item_id"), "category", "subcategory")
