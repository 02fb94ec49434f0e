"""Evaluate forecast accuracy against actuals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    sqrt,
    struct,
    try_divide,
    when,
)

from debutcast.functions.calendar import month_index
from debutcast.functions.measures import is_true, safe_divide
from debutcast.operators.actuals import (
    MONTH_KEY,
    get_latest_actuals,
    collect_first_steps,
    months_since_launch,
    with_total,
)
from debutcast.operators.ordering import with_descending_rank
from debutcast.sources.schemas import LABEL


def error_metrics(*names: str) -> list[Column]:
    """Return the named error metrics (all by default) as aggregates over ``forecast`` and ``actual``."""
    error = col("forecast") - col("actual")
    actual = col("actual")
    abs_error = F.abs(error)
    metrics = {
        "pair_count": count(error),
        "wape": try_divide(F.sum(abs_error), F.sum(F.abs(actual))),
        "bias": try_divide(F.sum(error), F.sum(actual)),
        "mae": avg(abs_error),
        "rmse": sqrt(avg(error * error)),
        "mape": avg(safe_divide(abs_error, actual)),
        "pinball_p50": avg(abs_error) / 2,
    }
    return [metrics[name].alias(name) for name in names or metrics]


def filter_historical_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the forecasts for items that have a sales history."""
    return forecasts_df.filter(col("item_type") == "HIST")


def pair_monthly_forecasts(
    monthly_forecasts_df: DataFrame, monthly_actuals_df: DataFrame
) -> DataFrame:
    """Join forecasts to actuals, returning one row per item and month that has both ``forecast`` and ``actual``."""
    return _filter_complete_pairs(
        _left_join_forecasts(monthly_actuals_df, monthly_forecasts_df)
    )


def pair_period_forecasts(
    period_forecasts_df: DataFrame, period_actuals_df: DataFrame
) -> DataFrame:
    """Return the periods that have both ``forecast`` and ``actual``, with the forecast's fiscal period number."""
    join_keys = ["item_id", "period_start"]
    forecasts_df = period_forecasts_df.select(
        *join_keys, "fiscal_period", col("period_units_p50").alias("forecast")
    )
    actuals_df = period_actuals_df.select(
        *join_keys, col("units_actual_period").alias("actual")
    )
    return _filter_complete_pairs(
        _deduplicate_by_key(forecasts_df, join_keys).join(
            _deduplicate_by_key(actuals_df, join_keys), join_keys
        )
    )


def errors_with_total(pairs_df: DataFrame, group_col: str) -> DataFrame:
    """Compute all error metrics by ``group_col``, plus a grand total row flagged by ``is_total``."""
    # An all-null row does not affect the metrics, but guarantees a total row when the input is empty.
    placeholder_df = pairs_df.sparkSession.range(1, numPartitions=1).drop("id")
    return (
        pairs_df.select(group_col, "forecast", "actual")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(group_col)
        .agg(
            (grouping(group_col) == 1).alias("is_total"),
            struct(*error_metrics()).alias("errors"),
        )
        .select("is_total", group_col, "errors.*")
        .filter(col("is_total") | (col("pair_count") > 0))
    )


def errors_by_condition(
    monthly_forecasts_df: DataFrame, monthly_actuals_df: DataFrame
) -> DataFrame:
    """Compute error metrics by months since launch and by whether the month had a promotion or a stockout."""
    conditions = {
        "months_since_launch": months_since_launch(),
        "had_promo": is_true(col("promo_weeks") > 0),
        "had_stockout": is_true(col("oos_weeks") > 0),
    }
    joined_df = _left_join_forecasts(
        get_latest_actuals(monthly_actuals_df), monthly_forecasts_df
    ).withColumns(conditions)
    return (
        _filter_complete_pairs(joined_df)
        .groupBy(*conditions)
        .agg(*error_metrics("pair_count", "wape", "bias"))
    )


def rank_forecast_errors(
    monthly_forecasts_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Rank items by the absolute error between their six-month forecast total and their label, largest first."""
    forecasts_df = monthly_forecasts_df.select(
        *MONTH_KEY, "monthly_units_p50"
    ).distinct()
    forecast, actual = col("total"), col(LABEL)
    totals_df = (
        with_total(
            collect_first_steps(
                forecasts_df, month_index("month_start"), units=col("monthly_units_p50")
            )
        )
        .join(features_df, "item_id")
        .filter(forecast.isNotNull() & actual.isNotNull())
        .select(
            "item_id",
            forecast.alias("forecast_units"),
            actual.alias("actual_units"),
            safe_divide(forecast, actual).alias("forecast_ratio"),
            F.round(F.abs(forecast - actual), 3).alias("miss"),
        )
    )
    return with_descending_rank(totals_df, "miss", "miss_rank").drop("miss")


def track_sales_against_plan(
    monthly_forecasts_df: DataFrame, monthly_actuals_df: DataFrame, tolerance: float
) -> DataFrame:
    """Compare each item's sales to date with its forecast, flagging it ``over`` or ``under`` if outside tolerance."""
    actual = col("actual_units")
    forecast = col("forecast_units")
    status = (
        when(actual > (1 + tolerance) * forecast, "over")
        .when(actual < (1 - tolerance) * forecast, "under")
        .otherwise("on_plan")
    )
    return (
        pair_monthly_forecasts(monthly_forecasts_df, monthly_actuals_df)
        .groupBy("item_id")
        .agg(
            count("*").alias("months_tracked"),
            F.sum("actual").alias("actual_units"),
            F.sum("forecast").alias("forecast_units"),
        )
        .withColumn("tracking_status", status)
    )


def _left_join_forecasts(
    monthly_actuals_df: DataFrame, monthly_forecasts_df: DataFrame
) -> DataFrame:
    forecasts_df = monthly_forecasts_df.select(
        *MONTH_KEY, col("monthly_units_p50").alias("forecast")
    )
    actuals_df = monthly_actuals_df.withColumnRenamed("units_actual_month", "actual")
    return actuals_df.join(
        _deduplicate_by_key(forecasts_df, MONTH_KEY), MONTH_KEY, "left"
    )


def _filter_complete_pairs(df: DataFrame) -> DataFrame:
    return df.filter(col("forecast").isNotNull() & col("actual").isNotNull())


def _deduplicate_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate on ``key_cols`` only, so that a later join on the same key needs no extra shuffle."""
    return df.groupBy(key_cols).agg(
        *(F.max(name).alias(name) for name in df.columns if name not in key_cols)
    )
