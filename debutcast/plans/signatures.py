"""Jobs that blend analog launch curves into shape signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from debutcast.functions.calendar import BASE_YEAR
from debutcast.models import seasonality
from debutcast.operators import signatures
from debutcast.operators.actuals import loaded_since, monthly_curves
from debutcast.operators.door_sales import weekly_curves
from debutcast.operators.joins import lookup
from debutcast.operators.matches import (
    QUERY_ID_COL,
    check_match_categories,
    get_matched_item_ids,
    with_blend_ratio,
)
from debutcast.operators.signatures import AGE_COL
from debutcast.session import materialize, run_concurrently
from debutcast.sources.warehouse import Warehouse


def generate_shape_signatures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    base_year: int = BASE_YEAR,
    product_id: str | None = None,
) -> DataFrame:
    """Validate the matches and blend each product's signature, aligning analogs by launch week.

    Overwrites ``match_checks`` and ``product_shape_signatures``. Failed checks are reported but do not
    drop any rows. If ``product_id`` is given, only that product's rows are replaced and returned.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    product_filter = (
        lit(True) if product_id is None else col(QUERY_ID_COL) == product_id
    )
    matches = inputs.read("analog_matches").filter(product_filter)
    checks = check_match_categories(
        matches, inputs.read("new_products"), inputs.read("product_catalog")
    )
    shapes = signatures.blend_shape_rows(_build_shape_rows(inputs, matches, base_year))

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = outputs.table(name, [QUERY_ID_COL])
        if product_id is None:
            return table.overwrite(df)
        table.merge(
            df,
            touched=spark.range(1, numPartitions=1).select(
                lit(product_id).alias(QUERY_ID_COL)
            ),
        )
        return table.read().filter(product_filter)

    _, stored_signatures = run_concurrently(
        spark,
        lambda: write_table("match_checks", checks),
        lambda: write_table("product_shape_signatures", shapes),
    )
    return stored_signatures


def analog_shape_rows(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Return the monthly analog rows used in each launch-week signature, with offsets, shares and weights."""
    inputs = Warehouse(spark, data_dir)
    return _build_shape_rows(inputs, inputs.read("analog_matches"), base_year)


def date_aligned_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend six-month signatures aligned by actual launch date, and report the spread across analogs."""
    inputs = Warehouse(spark, data_dir)
    blended = signatures.monthly_signatures(
        inputs.read("analog_matches"), inputs.read("monthly_actuals")
    )
    return blended.drop("scale_units")


def stockout_free_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend signatures excluding out-of-stock months, so supply gaps do not bias the forecasts."""
    inputs = Warehouse(spark, data_dir)
    matches = inputs.read("analog_matches")
    curves = monthly_curves(
        inputs.read("monthly_actuals"), get_matched_item_ids(matches)
    )
    return signatures.blend_without_stockouts(matches, curves)


def seasonally_adjusted_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend signatures seasonally adjusted to each product's launch month.

    This keeps a spring launch from inheriting an analog's December peak. Includes only new products
    with a launch date, and uses only analogs with complete data and a known season.
    """
    inputs = Warehouse(spark, data_dir)
    curves = monthly_curves(inputs.read("monthly_actuals"))
    launches = materialize(
        seasonality.prepare_seasonal_launches(curves, inputs.read("scale_features"))
    )
    factors = seasonality.fit_factors(launches)
    return seasonality.blend_seasonally_adjusted_signatures(
        inputs.read("analog_matches"), launches, factors, inputs.read("new_products")
    )


def weekly_shape_signatures(
    spark: SparkSession, data_dir: str, *, weeks: int = 26
) -> DataFrame:
    """Blend weekly signatures from door-level sales, avoiding the distortion of a partial first month."""
    inputs = Warehouse(spark, data_dir)
    matches = inputs.read("analog_matches")
    curves = weekly_curves(
        inputs.read("weekly_door_sales"), get_matched_item_ids(matches), weeks
    )
    return signatures.blend_curves(matches, curves, "week_no", weeks).select(
        QUERY_ID_COL, "week_no", "shape_share"
    )


def signatures_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every new product's signature from its analogs, falling back to its cluster, subcategory or the catalog."""
    inputs = Warehouse(spark, data_dir)
    return signatures.blend_with_fallback(
        inputs.read("new_products"),
        inputs.read("analog_matches"),
        inputs.read("product_catalog"),
        monthly_curves(inputs.read("monthly_actuals")),
    )


def refresh_signatures_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: str = "2026-03-01",
) -> DataFrame:
    """Recompute only the signatures affected by actuals loaded on or after ``since``.

    Recomputed rows are flagged as ``refreshed`` and merged into ``date_aligned_signatures``, which
    then matches a full rebuild. The first run initializes the table from the earlier loads.
    """
    inputs = Warehouse(spark, data_dir)
    matches = inputs.read("analog_matches")
    actuals = inputs.read("monthly_actuals")
    target_table = Warehouse(spark, out_dir).table(
        "date_aligned_signatures", [QUERY_ID_COL]
    )
    is_recent = loaded_since(since)

    def build_signatures(
        matches_df: DataFrame, actuals_df: DataFrame, refreshed: bool
    ) -> DataFrame:
        blended = signatures.monthly_signatures(matches_df, actuals_df)
        return blended.select(
            QUERY_ID_COL, AGE_COL, "shape_share", lit(refreshed).alias("refreshed")
        )

    def initialize_table() -> None:
        if not target_table.exists():
            target_table.overwrite(
                build_signatures(matches, actuals.filter(~is_recent), refreshed=False)
            )

    _, affected_ids = run_concurrently(
        spark,
        initialize_table,
        lambda: materialize(
            signatures.find_affected_products(matches, actuals.filter(is_recent))
        ),
    )
    affected_matches = materialize(
        lookup(matches, affected_ids, QUERY_ID_COL, "left_semi")
    )
    target_table.merge(
        build_signatures(affected_matches, actuals, refreshed=True),
        touched=affected_ids,
    )
    return target_table.read()


def _build_shape_rows(
    inputs: Warehouse, matches: DataFrame, base_year: int
) -> DataFrame:
    features = inputs.read("scale_features")
    actuals = inputs.read("monthly_actuals")
    return signatures.build_shape_rows(
        materialize(with_blend_ratio(matches)), features, actuals, base_year
    )
