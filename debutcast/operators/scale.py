"""Six-month unit sales ("scale"): labels derived from actuals, and model-free estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from debutcast.functions.calendar import HORIZON_MONTHS
from debutcast.functions.measures import or_zero, safe_divide, weighted_mean
from debutcast.operators.actuals import get_latest_actuals, months_since_launch
from debutcast.operators.joins import lookup
from debutcast.operators.matches import QUERY_ID_COL, SIMILARITY_COL, analogs
from debutcast.operators.ordering import order_statistics
from debutcast.sources.schemas import LABEL, NUMERIC_FEATURES


def with_launch_totals(features: DataFrame, monthly_actuals: DataFrame) -> DataFrame:
    """Add each item's unit sales for its first six months, and flag whether they match the stored label."""
    launch_totals = (
        get_latest_actuals(monthly_actuals)
        .withColumn("age", months_since_launch())
        .filter(col("age") < HORIZON_MONTHS)
        .groupBy("item_id")
        .agg(
            count("units_actual_month").alias("months_reported"),
            F.sum("units_actual_month").alias("units_6m"),
        )
    )
    return (
        features.join(launch_totals, "item_id", "left")
        .withColumn("months_reported", or_zero("months_reported").cast("int"))
        .withColumn("is_complete", col("months_reported") == HORIZON_MONTHS)
        .withColumn("label_agrees", col(LABEL) == col("units_6m"))
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean and Pearson correlation with the label, per category."""
    value = col("value")
    label = when(value.isNotNull(), col(LABEL))
    has_variance = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    return (
        features.filter(col(LABEL).isNotNull())
        .unpivot(["category", LABEL], list(NUMERIC_FEATURES), "feature", "value")
        .groupBy("category", "feature")
        .agg(
            count(value).alias("item_count"),
            avg(value).alias("feature_mean"),
            when(
                has_variance,
                try_divide(
                    covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
                ),
            ).alias("correlation"),
        )
    )


def scale_from_analogs(
    new_products: DataFrame, matches: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute the analogs' weighted mean six-month units, both unadjusted and scaled to the product's door count."""
    label = col(LABEL)
    door_count = col("door_count")
    weight = col(SIMILARITY_COL)
    analog_estimates = (
        analogs(matches, features.filter(label.isNotNull()))
        .groupBy(col(QUERY_ID_COL).alias("new_product_id"))
        .agg(
            count("*").alias("analog_count"),
            weighted_mean(label, weight).alias("scale_units"),
            weighted_mean(safe_divide(label, door_count), weight).alias(
                "units_per_door"
            ),
        )
    )
    return (
        new_products.join(analog_estimates, "new_product_id", "left")
        .join(
            features.select(col("item_id").alias("new_product_id"), door_count),
            "new_product_id",
            "left",
        )
        .select(
            "new_product_id",
            or_zero("analog_count").alias("analog_count"),
            "scale_units",
            (door_count * col("units_per_door")).alias("door_adjusted_units"),
        )
    )


def scale_from_like_clusters(
    new_products: DataFrame, catalog: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the size and the mean and median six-month units of each new product's intended like-cluster."""
    cluster_col = "intended_like_cluster"
    members = catalog.select(
        col("product_id").alias("item_id"), col("like_cluster").alias(cluster_col)
    )
    cluster_sizes = members.groupBy(cluster_col).agg(count("*").alias("member_count"))
    label_stats = order_statistics(
        members.join(features, "item_id"), [cluster_col], LABEL
    )
    return lookup(
        new_products,
        cluster_sizes.join(label_stats, cluster_col, "left"),
        cluster_col,
        "left",
    ).select(
        "new_product_id",
        cluster_col,
        or_zero("member_count").alias("member_count"),
        or_zero("count").alias("labelled_count"),
        col("mean").alias("mean_units_6m"),
        col("median").alias("median_units_6m"),
    )
