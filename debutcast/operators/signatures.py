"""Shape signatures: the expected distribution of a new product's launch sales over time.

A signature is the similarity-weighted average of the launch curves of a product's analogs,
each normalized by its own total. All products are processed in a single query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    posexplode,
    struct,
    try_divide,
)

from debutcast.functions.calendar import (
    BASE_YEAR,
    HORIZON_MONTHS,
    week_to_month,
    wrapped_month_offset,
)
from debutcast.functions.key_filter import bloom_semi_join
from debutcast.functions.measures import total, weighted_mean
from debutcast.functions.vectors import array_sum
from debutcast.operators.actuals import (
    actuals_from_launch,
    monthly_curves,
    filter_items,
)
from debutcast.operators.joins import lookup
from debutcast.operators.matches import (
    MATCH_ID_COL,
    QUERY_ID_COL,
    SIMILARITY_COL,
    analogs,
    get_matched_item_ids,
)
from debutcast.session import materialize
from debutcast.sources.schemas import LABEL

AGE_COL = "normalized_month"

_SHARE_SQL = "units[{step}] / total"
_BLENDED_SHARE_SQL = f"sum({_SHARE_SQL} * {SIMILARITY_COL}) / sum({SIMILARITY_COL})"


def build_shape_rows(
    ratios: DataFrame,
    features: DataFrame,
    monthly_actuals: DataFrame,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Return one row per match and analog sales month, aligned by the analog's launch week.

    ``ratios`` contains matches with their ``blend_ratio``. ``weighted_pct`` is the month's contribution
    to the signature: its share of the analog's six-month label, weighted by that ratio.
    """
    ratios = ratios.select(
        QUERY_ID_COL, col(MATCH_ID_COL).alias("item_id"), "blend_ratio"
    )
    analog_actuals = (
        filter_items(
            actuals_from_launch(monthly_actuals), ratios.select("item_id").distinct()
        )
        .join(features.select("item_id", "launch_abs_week", LABEL), "item_id")
        .select(
            "item_id",
            "launch_month",
            "title",
            "units_actual_month",
            "promo_weeks",
            "launch_abs_week",
            LABEL,
        )
    )
    return (
        lookup(ratios, analog_actuals, "item_id")
        .select(QUERY_ID_COL, *analog_actuals.columns, "blend_ratio")
        .withColumn(
            "min_launch_month", week_to_month(col("launch_abs_week"), base_year)
        )
        .withColumn(
            AGE_COL, wrapped_month_offset(col("launch_month"), col("min_launch_month"))
        )
        .withColumn("percent_of_6m_target", try_divide("units_actual_month", LABEL))
        .withColumn(
            "weighted_pct", col("percent_of_6m_target") * col("blend_ratio") / 100
        )
    )


def blend_shape_rows(shape_rows: DataFrame) -> DataFrame:
    """Sum ``build_shape_rows`` output by product and month, and normalize each product's shares to sum to 1."""
    blended_share = col("blended_pct_of_6m")
    product_total = F.sum(blended_share).over(Window.partitionBy(QUERY_ID_COL))
    return (
        shape_rows.filter(col(AGE_COL).isNotNull())
        .groupBy(QUERY_ID_COL, AGE_COL)
        .agg(total("weighted_pct").alias("blended_pct_of_6m"))
        .withColumn(
            "blended_pct_of_6m_normalized", try_divide(blended_share, product_total)
        )
    )


def blend_curves(
    matches: DataFrame,
    curves: DataFrame,
    age: str = AGE_COL,
    length: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return the blended ``shape_share``, min/max analog share and weighted mean total per product and step.

    Curves are aggregated as arrays and exploded last, so the shuffle carries one row per product
    and a downstream join on product needs no additional shuffle.
    """
    blended = (
        analogs(matches, curves)
        .groupBy(QUERY_ID_COL)
        .agg(
            _aggregate_per_step(_BLENDED_SHARE_SQL, length).alias("shares"),
            _aggregate_per_step(f"min({_SHARE_SQL})", length).alias("lowest"),
            _aggregate_per_step(f"max({_SHARE_SQL})", length).alias("highest"),
            count("*").alias("analog_count"),
            weighted_mean(col("total"), col(SIMILARITY_COL)).alias("scale_units"),
        )
    )
    return blended.select("*", posexplode("shares").alias(age, "shape_share")).select(
        QUERY_ID_COL,
        age,
        "shape_share",
        get("lowest", age).alias("min_share"),
        get("highest", age).alias("max_share"),
        "analog_count",
        "scale_units",
    )


def monthly_signatures(matches: DataFrame, monthly_actuals: DataFrame) -> DataFrame:
    """Apply ``blend_curves`` to the matched items' first six months, filtering out other items at scan time."""
    matched_item_ids = get_matched_item_ids(matches)
    return blend_curves(
        matches,
        monthly_curves(
            bloom_semi_join(monthly_actuals, matched_item_ids), matched_item_ids
        ),
    )


def blend_without_stockouts(matches: DataFrame, curves: DataFrame) -> DataFrame:
    """Blend each month's in-stock analogs, falling back to all analogs if none were in stock."""
    in_stock_filter = "FILTER (WHERE NOT stocked_out[{step}])"
    in_stock_share = f"sum({_SHARE_SQL} * {SIMILARITY_COL}) {in_stock_filter} / sum({SIMILARITY_COL}) {in_stock_filter}"
    return (
        analogs(matches, curves)
        .groupBy(QUERY_ID_COL)
        .agg(
            _aggregate_per_step(f"count(*) {in_stock_filter}").alias("counts"),
            _aggregate_per_step(
                f"coalesce({in_stock_share}, {_BLENDED_SHARE_SQL})"
            ).alias("shares"),
        )
        .select(
            "*",
            array_sum("shares").alias("whole"),
            posexplode("shares").alias(AGE_COL, "raw_share"),
        )
        .withColumns(
            {
                "clean_analogs": get("counts", AGE_COL),
                "shape_share": try_divide("raw_share", "whole"),
            }
        )
        .select(QUERY_ID_COL, AGE_COL, "clean_analogs", "raw_share", "shape_share")
    )


def blend_with_fallback(
    new_products: DataFrame, matches: DataFrame, catalog: DataFrame, curves: DataFrame
) -> DataFrame:
    """Build each product's signature from its analogs, falling back to its cluster, subcategory, then the catalog.

    Each group's average shape is computed once and joined as a lookup, which avoids joining
    products to individual group members.
    """
    curves = materialize(curves.select("item_id", "units", "total"))
    hierarchy = catalog.select("product_id", "like_cluster", "category", "subcategory")
    members = curves.join(
        hierarchy.toDF("item_id", "intended_like_cluster", "category", "subcategory"),
        "item_id",
    )
    members = members.withColumn(SIMILARITY_COL, lit(1.0))
    fallback_levels = {
        "analogs": (
            analogs(matches, curves).withColumnRenamed(QUERY_ID_COL, "new_product_id"),
            ["new_product_id"],
        ),
        "cluster": (members, ["intended_like_cluster"]),
        "subcategory": (members, ["category", "subcategory"]),
    }

    products = new_products
    for basis, (group_curves, join_keys) in fallback_levels.items():
        products = lookup(
            products,
            _average_shapes_by_group(group_curves, join_keys, basis),
            join_keys,
            "left",
        )
    catalog_shape = (
        _average_shapes_by_group(members, [], "catalog")
        .filter("by_catalog.item_count > 0")
        .scalar()
    )
    selected_shape = coalesce(
        *(f"by_{basis}" for basis in fallback_levels), catalog_shape
    )
    return (
        products.select("new_product_id", selected_shape.alias("chosen"))
        .select("*", posexplode("chosen.shares").alias(AGE_COL, "shape_share"))
        .select(
            "new_product_id",
            AGE_COL,
            "chosen.basis",
            "chosen.item_count",
            "shape_share",
        )
    )


def find_affected_products(matches: DataFrame, changed_actuals: DataFrame) -> DataFrame:
    """Return the distinct IDs of new products matched to any item in ``changed_actuals``."""
    changed_item_ids = changed_actuals.select(
        col("item_id").alias(MATCH_ID_COL)
    ).distinct()
    return (
        lookup(matches, changed_item_ids, MATCH_ID_COL, "left_semi")
        .select(QUERY_ID_COL)
        .distinct()
    )


def _average_shapes_by_group(
    curves: DataFrame, key: Sequence[str], basis: str
) -> DataFrame:
    shares = _aggregate_per_step(_BLENDED_SHARE_SQL).alias("shares")
    shape = struct(lit(basis).alias("basis"), count("*").alias("item_count"), shares)
    return curves.groupBy(*key).agg(shape.alias(f"by_{basis}"))


def _aggregate_per_step(sql_template: str, length: int = HORIZON_MONTHS) -> Column:
    """Build an array column by evaluating the SQL aggregate template at each ``{step}`` of a curve."""
    return expr(
        f"array({', '.join(sql_template.format(step=step) for step in range(length))})"
    )
