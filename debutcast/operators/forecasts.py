"""Forecasts computed as a six-month total (scale) times a launch curve (shape), by month or fiscal period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    grouping,
    last_day,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    trunc,
    when,
    xxhash64,
)

from debutcast.functions.calendar import (
    HORIZON_MONTHS,
    first_sales_week_start,
    month_after_launch,
    period_start_date,
    period_index,
    period_number,
    week_start,
)
from debutcast.functions.measures import safe_divide, total
from debutcast.operators.actuals import (
    get_latest_actuals,
    months_since_launch,
    filter_items,
)
from debutcast.operators.joins import with_group_aggregates
from debutcast.operators.matches import MATCH_ID_COL, QUERY_ID_COL, analogs
from debutcast.operators.ordering import order_statistics
from debutcast.operators.signatures import AGE_COL, blend_curves
from debutcast.session import materialize

PRODUCT_ID_COL = "new_product_id"

# Peers per backtested launch (same as a new product's analog count), and approximate launches per hash bucket.
PEERS = 3
LANE_LAUNCHES = 100_000

# Errors are relative to the forecast plus this fraction of the six-month units, since a monthly forecast may be 0.
ERROR_OFFSET = 0.02


def monthly_forecast(signatures: DataFrame, new_products: DataFrame) -> DataFrame:
    """Forecast monthly units as ``shape_share`` times ``scale_units``, dated from the planned launch."""
    units = col("scale_units") * col("shape_share")
    return _with_forecast_dates(signatures, new_products).select(
        PRODUCT_ID_COL,
        AGE_COL,
        "month_start",
        "shape_share",
        "scale_units",
        units.alias("monthly_units_p50"),
    )


def median_forecast(
    matches: DataFrame, curves: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Forecast each month as the median of the analogs' sales, and include their range."""
    analog_sales = analogs(matches, curves).select(
        QUERY_ID_COL, posexplode("units").alias(AGE_COL, "sold")
    )
    monthly_stats = order_statistics(analog_sales, [QUERY_ID_COL, AGE_COL], "sold")
    return _with_forecast_dates(monthly_stats, new_products).select(
        PRODUCT_ID_COL,
        AGE_COL,
        "month_start",
        col("median").alias("monthly_units_p50"),
        col("low").alias("units_low"),
        col("high").alias("units_high"),
        col("count").alias("analog_count"),
    )


def range_forecast(
    signatures: DataFrame,
    scales: DataFrame,
    error_ranges: DataFrame,
    new_products: DataFrame,
) -> DataFrame:
    """Forecast monthly P50 from the six-month ``units_p50``, with P10 and P90 from historical ``error_ranges``."""
    months = _with_forecast_dates(signatures, new_products).join(
        scales.select(col("item_id").alias(PRODUCT_ID_COL), "units_p50"), PRODUCT_ID_COL
    )
    median = col("units_p50") * greatest("shape_share", lit(0.0))
    # ``error_ranges`` has one row per month since launch, so it is small enough to broadcast.
    return months.join(broadcast(error_ranges), AGE_COL, "left").select(
        PRODUCT_ID_COL,
        AGE_COL,
        "month_start",
        least(median, col("low") * _error_scale()).alias("monthly_units_p10"),
        median.alias("monthly_units_p50"),
        greatest(median, col("high") * _error_scale()).alias("monthly_units_p90"),
    )


def monthly_error_ranges(
    curves: DataFrame, scales: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute P10 (``low``) and P90 (``high``) of historical actual-to-forecast ratios for each month since launch.

    Each past launch is backtested using its ``units_p50`` and the mean shape of ``PEERS`` other launches, from
    its like-cluster where available. The errors therefore capture uncertainty in both scale and shape.
    """
    cluster = coalesce("like_cluster", "item_id")
    launches = curves.join(scales.select("item_id", "units_p50"), "item_id").join(
        catalog.select(
            col("product_id").alias("item_id"), "like_cluster", "subcategory"
        ),
        "item_id",
    )
    # Salt large clusters, then hash the salted keys into buckets small enough for one task to sort.
    with_cluster_size = with_group_aggregates(
        materialize(launches.withColumn("cluster", cluster)),
        "cluster",
        count("*").alias("members"),
    )
    salt = pmod(xxhash64("item_id"), ceil(col("members") / LANE_LAUNCHES))
    bucket = pmod(xxhash64("cluster", salt), lit(catalog.count() // LANE_LAUNCHES + 1))
    peer_window = (
        Window.partitionBy("subcategory", bucket)
        .orderBy("cluster", xxhash64("item_id"))
        .rowsBetween(-PEERS, -1)
    )
    peer_shares = array(
        *(
            avg(col("units")[age] / col("total")).over(peer_window)
            for age in range(HORIZON_MONTHS)
        )
    )
    bounds = percentile_approx(
        greatest(get("units", AGE_COL), lit(0)) / _error_scale(), [0.1, 0.9]
    )
    return (
        with_cluster_size.withColumn("shares", peer_shares)
        .select(
            "units", "units_p50", posexplode("shares").alias(AGE_COL, "shape_share")
        )
        .filter(col("shape_share").isNotNull() & (col("units_p50") > 0))
        .groupBy(AGE_COL)
        .agg(bounds[0].alias("low"), bounds[1].alias("high"))
    )


def compare_forecasts(
    old_forecast: DataFrame,
    new_forecast: DataFrame,
    old_matches: DataFrame,
    new_matches: DataFrame,
) -> DataFrame:
    """Full outer join two forecasts by product and month, and flag products whose set of matches changed."""
    previous_units = old_forecast.select(
        PRODUCT_ID_COL, AGE_COL, col("monthly_units_p50").alias("previous_units_p50")
    )
    pair_counts = (
        old_matches.select(QUERY_ID_COL, MATCH_ID_COL)
        .union(new_matches.select(QUERY_ID_COL, MATCH_ID_COL))
        .groupBy(QUERY_ID_COL, MATCH_ID_COL)
        .count()
    )
    change_flags = pair_counts.groupBy(col(QUERY_ID_COL).alias(PRODUCT_ID_COL)).agg(
        bool_or(col("count") == 1).alias("matches_changed")
    )
    return previous_units.join(
        new_forecast.select(PRODUCT_ID_COL, AGE_COL, "monthly_units_p50"),
        [PRODUCT_ID_COL, AGE_COL],
        "full",
    ).join(change_flags, PRODUCT_ID_COL)


def period_forecast(
    matches: DataFrame, curves: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Forecast the first six fiscal periods; the first starts in the launch week, not at the period boundary."""
    launch_date = col("planned_launch_date")
    period = period_index(launch_date) + col("period_no")
    period_start = when(col("period_no") == 0, week_start(launch_date)).otherwise(
        period_start_date(period)
    )
    return (
        blend_curves(matches, curves, "period_no")
        .withColumnRenamed(QUERY_ID_COL, PRODUCT_ID_COL)
        .join(new_products.filter(launch_date.isNotNull()), PRODUCT_ID_COL)
        .select(
            PRODUCT_ID_COL,
            "period_no",
            period_number(period).alias("fiscal_period"),
            period_start.alias("period_start"),
            "shape_share",
            (col("shape_share") * col("scale_units")).alias("period_units_p50"),
        )
    )


def weekly_forecast(
    shapes: DataFrame, scales: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Allocate each product's ``scale_units`` to the weeks from launch, with each week's month and fiscal period.

    As in all period tables, the first period starts on the Monday of the launch week.
    """
    monday = date_add(week_start("planned_launch_date"), col("week_no") * 7)
    period = period_index(monday)
    launches = new_products.select(PRODUCT_ID_COL, "planned_launch_date").join(
        scales.select(PRODUCT_ID_COL, "scale_units"), PRODUCT_ID_COL
    )
    return (
        shapes.select(col(QUERY_ID_COL).alias(PRODUCT_ID_COL), "week_no", "shape_share")
        .join(launches.dropna(), PRODUCT_ID_COL)
        .select(
            PRODUCT_ID_COL,
            "week_no",
            monday.alias("week_start"),
            trunc(monday, "month").alias("month_start"),
            period_number(period).alias("fiscal_period"),
            greatest(
                period_start_date(period), week_start("planned_launch_date")
            ).alias("period_start"),
            (col("shape_share") * col("scale_units")).alias("weekly_units_p50"),
        )
    )


def roll_up_weekly_forecast(
    forecast: DataFrame, bucket_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Sum weekly units into ``output_col`` by product and ``bucket_cols``, with ``weeks_covered`` and ``last_week``."""
    return forecast.groupBy(PRODUCT_ID_COL, *bucket_cols).agg(
        count("*").cast("int").alias("weeks_covered"),
        F.max("week_start").alias("last_week"),
        F.sum("weekly_units_p50").alias(output_col),
    )


def with_historical_items(
    forecast: DataFrame, new_products: DataFrame, existing_forecasts: DataFrame
) -> DataFrame:
    """Union the dated forecasts of new products (``NEW``) with the ``HIST`` rows of ``existing_forecasts``."""
    scheduled_products = new_products.filter(
        col("planned_launch_date").isNotNull()
    ).select(PRODUCT_ID_COL, "title")
    new_forecasts = forecast.join(scheduled_products, PRODUCT_ID_COL).withColumns(
        {"item_id": col(PRODUCT_ID_COL), "item_type": lit("NEW")}
    )
    return new_forecasts.select(existing_forecasts.columns).unionByName(
        existing_forecasts.filter(col("item_type") == "HIST").distinct()
    )


def months_to_periods(monthly_forecasts: DataFrame) -> DataFrame:
    """Allocate each month's forecast evenly across its Mondays, then sum by fiscal period."""
    first_monday = first_sales_week_start("month_start")
    num_weeks = (datediff(last_day("month_start"), first_monday) / 7).cast("int") + 1
    return (
        _deduplicate_forecasts(monthly_forecasts)
        .withColumns({"monday": first_monday, "weeks": num_weeks})
        .withColumn("week", explode(sequence(lit(0), col("weeks") - 1)))
        .groupBy(
            "item_id",
            "item_type",
            period_index(date_add("monday", col("week") * 7)).alias("period"),
        )
        .agg(
            count("*").cast("int").alias("weeks_covered"),
            F.sum(col("monthly_units_p50") / col("weeks")).alias("period_units_p50"),
        )
        .select(
            "item_id",
            "item_type",
            period_start_date(col("period")).alias("period_start"),
            period_number(col("period")).alias("fiscal_period"),
            "weeks_covered",
            "period_units_p50",
        )
    )


def rollup(
    monthly_forecasts: DataFrame, new_products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate each month's overall and new-product units at subcategory, category and grand total level."""

    def select_categories(products: DataFrame, id_col: str, is_new: bool) -> DataFrame:
        return products.select(
            col(id_col).alias("item_id"),
            lit(is_new).alias("is_new"),
            "category",
            "subcategory",
        )

    product_categories = select_categories(
        new_products, PRODUCT_ID_COL, True
    ).unionByName(select_categories(catalog, "product_id", False))
    units = col("monthly_units_p50")
    subcategory_totals = (
        _deduplicate_forecasts(monthly_forecasts)
        .withColumn("is_new", col("item_type") == "NEW")
        .join(product_categories, ["item_id", "is_new"], "left")
        .groupBy("month_start", "category", "subcategory")
        .agg(
            count("*").alias("item_count"),
            F.sum(units).alias("total_units"),
            total(when(col("is_new"), units)).alias("new_units"),
        )
    )
    group_cols = subcategory_totals.columns[:3]
    measure_cols = subcategory_totals.columns[3:]
    rollup_level = (
        when(grouping("category") == 1, "total")
        .when(grouping("subcategory") == 1, "category")
        .otherwise("subcategory")
    )
    return (
        subcategory_totals.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            rollup_level.alias("rollup_level"),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
        .select("month_start", "rollup_level", "category", "subcategory", *measure_cols)
    )


def reforecast(
    signatures: DataFrame, monthly_actuals: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Re-estimate each launched product's six-month units as sales to date divided by the shape share to date."""
    actuals_to_date = (
        filter_items(
            get_latest_actuals(monthly_actuals),
            new_products.select(col(PRODUCT_ID_COL).alias("item_id")),
        )
        .select(
            col("item_id").alias(QUERY_ID_COL),
            months_since_launch().alias(AGE_COL),
            "units_actual_month",
        )
        .dropna()
    )
    return (
        actuals_to_date.join(signatures, [QUERY_ID_COL, AGE_COL])
        .groupBy(col(QUERY_ID_COL).alias(PRODUCT_ID_COL))
        .agg(
            count("*").cast("int").alias("months_observed"),
            F.sum("units_actual_month").alias("units_to_date"),
            F.sum("shape_share").alias("share_to_date"),
            F.max("scale_units").alias("initial_units_6m"),
        )
        .withColumn(
            "revised_units_6m", safe_divide(col("units_to_date"), col("share_to_date"))
        )
    )


def _error_scale() -> Column:
    return col("units_p50") * (greatest("shape_share", lit(0.0)) + ERROR_OFFSET)


def _with_forecast_dates(months: DataFrame, new_products: DataFrame) -> DataFrame:
    return (
        months.withColumnRenamed(QUERY_ID_COL, PRODUCT_ID_COL)
        .join(
            new_products.select(PRODUCT_ID_COL, "planned_launch_date"), PRODUCT_ID_COL
        )
        .withColumn("month_start", month_after_launch("planned_launch_date", AGE_COL))
    )


def _deduplicate_forecasts(monthly_forecasts: DataFrame) -> DataFrame:
    forecasts = monthly_forecasts.select(
        "item_id", "item_type", "month_start", "monthly_units_p50"
    )
    return forecasts.dropna(subset="monthly_units_p50").distinct()
